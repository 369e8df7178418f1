"""Collect row count metrics with Spark observations, without an extra pass over the data."""

import logging
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def get_observed_metrics(observation: Observation) -> dict:
    """Return an executed plan's observed metrics, or an empty dict if Spark pruned the branch due to an empty table."""
    try:
        return observation.get
    except Py4JJavaError:
        return {}


class BaseRowCounter(Protocol):
    """Callback that a job invokes at each point in its plan where rows can be counted."""

    def __call__(self, rows: DataFrame, name: str, **conditions: str) -> DataFrame:
        """Return ``rows`` unchanged, recording the total as ``name`` and each condition's count under its keyword."""


class RowCounter:
    """Counts rows at named points in one query plan. Use for logging only: retried tasks may be double-counted."""

    def __init__(self) -> None:
        self._points: list[tuple[list[str], Observation]] = []

    def __call__(self, rows: DataFrame, name: str, **conditions: str) -> DataFrame:
        metric_exprs = {
            name: "count(*)",
            **{
                alias: f"count_if({condition})"
                for alias, condition in conditions.items()
            },
        }
        observation = Observation()
        self._points.append((list(metric_exprs), observation))
        return rows.observe(
            observation,
            *(F.expr(f"{expr} AS {alias}") for alias, expr in metric_exprs.items()),
        )

    def report(self) -> dict[str, int | None]:
        """Log and return the counts, with None for points that no task reached. Call only after the plan has run."""
        counts: dict[str, int | None] = {}
        for metric_names, observation in self._points:
            counts |= dict.fromkeys(metric_names) | get_observed_metrics(observation)
        log.info(
            "Row counts: %s",
            ", ".join(f"{name} {count}" for name, count in counts.items()),
        )
        return counts


def uncounted(rows: DataFrame, name: str, **conditions: str) -> DataFrame:
    """No-op replacement for ``RowCounter`` when counts are not needed."""
    return rows
