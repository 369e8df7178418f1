"""Compute exact order statistics without sorting or shuffling the values.

The first pass builds a histogram with log-scale bins. Each later pass subdivides only the bins that contain a
requested rank, until the value at that rank is known. Tasks emit only per-bin aggregates. A million values
take two passes and a trillion about four.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.literals import sql_double, sql_name
from latecast.functions.numeric import is_finite

_BINS_PER_DOUBLING = 128
_SUBDIVISIONS = 4096


class OrderStatistics(NamedTuple):
    """A group's value count and its values at the requested ranks."""

    size: int
    values: list[float]


class _RankBin(NamedTuple):
    """A histogram bin covering ranks ``first`` to ``last`` (inclusive) of a group."""

    group: int
    first: int
    last: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bin must be subdivided to determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def select_values_at_ranks(
    df: DataFrame,
    get_ranks: Callable[[int, int], Sequence[int]],
    subdivisions: int = _SUBDIVISIONS,
) -> dict[int, OrderStatistics]:
    """Return each group's values at the 0-based ranks given by ``get_ranks(group, size)``.

    Non-finite values are ignored, and groups with no finite values are omitted.

    ``df`` must have a low-cardinality integer ``group`` column and a double ``value`` column. It is scanned
    several times, so it should come from a stored or materialized table.
    """
    df = df.filter(is_finite("value"))
    log_bin_sql = f"struct(sign(value), floor({_BINS_PER_DOUBLING} * log2(abs(value))))"
    group_sizes, bin_by_rank = {}, {}
    for group, bin_stats in _count_bins(df, "group", log_bin_sql).items():
        bins = _assign_bin_ranks(group, 0, bin_stats)
        group_sizes[group] = bins[-1].last + 1
        bin_by_rank.update(
            {
                (group, rank): _find_bin_for_rank(bins, rank)
                for rank in get_ranks(group, group_sizes[group])
            }
        )

    while unresolved_bins := sorted(
        {
            rank_bin
            for (_, rank), rank_bin in bin_by_rank.items()
            if rank_bin.value_at(rank) is None
        }
    ):
        sub_bins = _subdivide_bins(df, unresolved_bins, subdivisions)
        bin_by_rank = {
            (group, rank): _find_bin_for_rank(sub_bins.get(rank_bin, [rank_bin]), rank)
            for (group, rank), rank_bin in bin_by_rank.items()
        }
    return {
        group: OrderStatistics(
            size,
            [
                bin_by_rank[group, rank].value_at(rank)
                for rank in get_ranks(group, size)
            ],
        )
        for group, size in group_sizes.items()
    }


def as_fraction(level: float) -> Fraction:
    """Convert a quantile level to a fraction to avoid floating-point error, so that 0.99 of 100 is exactly 99."""
    return Fraction(level).limit_denominator(100_000)


def exact_quantiles(
    df: DataFrame, levels: Mapping[str, float]
) -> dict[str, float | None]:
    """Compute each column's linearly interpolated quantile at its given level, or None if it has no finite values."""
    columns = list(levels)

    def get_fractional_rank(col_index: int, size: int) -> Fraction:
        return (size - 1) * as_fraction(levels[columns[col_index]])

    def get_adjacent_ranks(col_index: int, size: int) -> list[int]:
        lower_rank = int(get_fractional_rank(col_index, size))
        return [lower_rank, min(lower_rank + 1, size - 1)]

    casts_sql = ", ".join(f"double({sql_name(name)})" for name in columns)
    values_df = df.selectExpr(f"posexplode(array({casts_sql})) AS (group, value)")
    quantiles: dict[str, float | None] = dict.fromkeys(columns)
    for col_index, (size, (lower, upper)) in select_values_at_ranks(
        values_df, get_adjacent_ranks
    ).items():
        quantiles[columns[col_index]] = lower + (upper - lower) * float(
            get_fractional_rank(col_index, size) % 1
        )
    return quantiles


def _count_bins(
    df: DataFrame, key_sql: str, bin_sql: str
) -> dict[Hashable, list[tuple[float, float, int]]]:
    """Collect the (min, max, count) of each bin, grouped by the non-null values of the ``key_sql`` expression."""
    bin_stats_df = (
        df.selectExpr(f"{key_sql} AS owner", f"{bin_sql} AS cell", "value")
        .filter("owner IS NOT NULL")
        .groupBy("owner", "cell")
        .agg(F.expr("min(value)"), F.expr("max(value)"), F.expr("count(*)"))
        .drop("cell")
    )
    stats_by_key = defaultdict(list)
    for key, low, high, size in bin_stats_df.collect():
        stats_by_key[key].append((low, high, size))
    return stats_by_key


def _assign_bin_ranks(
    group: int, first_rank: int, bin_stats: Iterable[tuple[float, float, int]]
) -> list[_RankBin]:
    bins = []
    for low, high, size in sorted(bin_stats):
        bins.append(_RankBin(group, first_rank, first_rank + size - 1, low, high))
        first_rank += size
    return bins


def _find_bin_for_rank(bins: Sequence[_RankBin], rank: int) -> _RankBin:
    return bins[bisect_right(bins, rank, key=lambda rank_bin: rank_bin.first) - 1]


def _subdivide_bins(
    df: DataFrame, bins: Sequence[_RankBin], subdivisions: int
) -> dict[_RankBin, list[_RankBin]]:
    """Split each bin into equal-width sub-bins, or by distinct value if it has at most ``subdivisions`` values."""

    def build_bin_predicate(rank_bin: _RankBin) -> str:
        return f"group = {rank_bin.group} AND value >= {sql_double(rank_bin.low)} AND value <= {sql_double(rank_bin.high)}"

    def build_sub_bin_sql(rank_bin: _RankBin) -> str:
        if rank_bin.last - rank_bin.first < subdivisions:
            return "value"
        return f"floor((value - {sql_double(rank_bin.low)}) / {sql_double(rank_bin.high - rank_bin.low)} * {subdivisions})"

    parent_bin_cases = " ".join(
        f"WHEN {build_bin_predicate(rank_bin)} THEN {index}"
        for index, rank_bin in enumerate(bins)
    )
    sub_bin_cases = " ".join(
        f"WHEN {index} THEN {build_sub_bin_sql(rank_bin)}"
        for index, rank_bin in enumerate(bins)
    )
    bin_stats = _count_bins(
        df, f"CASE {parent_bin_cases} END", f"CASE owner {sub_bin_cases} END"
    )
    return {
        rank_bin: _assign_bin_ranks(rank_bin.group, rank_bin.first, bin_stats[index])
        for index, rank_bin in enumerate(bins)
    }
