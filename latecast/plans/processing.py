"""Transform the consolidated table into the processed table used to train the final models."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.operators.features import OutlierLimits, clean_features
from latecast.operators.history import with_purchase_ordered_rate
from latecast.sources.folders import read_json, write_json
from latecast.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Processed:
    """The processed rows and the fitted preprocessing constants, which must be reused for new items."""

    rows: DataFrame
    limits: OutlierLimits
    late_share: float | None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Processed:
        """Load the table and constants written by ``write_processed``."""
        df = read_table(spark, path)
        constants = read_json(spark, _constants_path(path))
        return cls(df, OutlierLimits(**constants["limits"]), constants["late_share"])


def _constants_path(path: str) -> str:
    return f"{path.rstrip('/')}_constants.json"


def write_processed(consolidated_df: DataFrame, path: str) -> Processed:
    """Add calendar, deadline and seller features to the stored consolidated table and write the result.

    The seller history and its prior are computed from the cleaned rows only. Every pass except the last reads
    just a few columns. The fitted constants are written to a JSON sidecar file next to the table.
    """
    cleaned_df, limits = clean_features(consolidated_df)
    row_count, late_share = cleaned_df.selectExpr("count(*)", "avg(is_late)").first()
    log.info(
        "Dispatch windows capped at %s days; %d rows remain",
        limits.dispatch_cap,
        row_count,
    )

    features_df = with_purchase_ordered_rate(cleaned_df, late_share, row_count)
    validated_df = features_df.withColumn(
        "seller_late_rate",
        F.expr("coalesce(seller_late_rate, raise_error('seller_late_rate is null'))"),
    )
    write_json(
        cleaned_df.sparkSession,
        _constants_path(path),
        {"limits": asdict(limits), "late_share": late_share},
    )
    return Processed(write_table(validated_df, path), limits, late_share)
