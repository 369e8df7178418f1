"""Exact summary statistics, histograms and density estimates for numeric columns.

Most operators take long-format *values*: grouping columns plus a double ``value``, as returned by ``unpivot_measures``.

Spark's exact ``percentile`` collects all values of a group in one task. The summaries here use *value
counts* instead, which add the frequency ``n``. Counting collapses duplicate values before the
shuffle, and cumulative counts give each value's position in sort order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.functions.literals import create_empty_df, sql_double, sql_name, sql_text
from latecast.functions.numeric import is_finite
from latecast.operators.running import with_running_totals
from latecast.operators.selection import as_fraction
from latecast.sources.scratch import materialize, write_scratch_table

# Assigns a value on a bin edge to the upper bin even if floating-point error puts it slightly below the edge.
BIN_EDGE_EPSILON = 1e-9
WHISKER_IQR_MULTIPLIER = 1.5

# Beyond this many bandwidths a Gaussian kernel is below 1e-21 of its peak.
_KERNEL_CUTOFF = 10

Measures = Sequence[str] | Mapping[str, str]


def unpivot_measures(
    df: DataFrame, measures: Measures, label_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the measure name in ``label_col`` and a double ``value``.

    ``measures`` lists columns or maps names to SQL expressions. Unpivoting lets all measures share one scan.
    """
    exprs = (
        measures
        if isinstance(measures, Mapping)
        else {column: sql_name(column) for column in measures}
    )
    stack_args = ", ".join(
        f"{sql_text(label)}, double({expr})" for label, expr in exprs.items()
    )
    return df.selectExpr(
        *keep, f"stack({len(exprs)}, {stack_args}) AS ({label_col}, value)"
    )


def value_counts(
    values_df: DataFrame,
    group_cols: Sequence[str],
    *extra_aggs: Column,
    weight: str = "1",
) -> DataFrame:
    """Count each finite value per group and materialize the result. Each row counts as ``weight`` occurrences."""
    grouped = values_df.filter(is_finite("value")).groupBy(*group_cols, "value")
    return materialize(grouped.agg(F.expr(f"sum({weight}) AS n"), *extra_aggs))


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the number of smaller values (``n_before``) and the group total (``n_total``) to value counts."""
    return with_running_totals(
        counts_df.selectExpr("*", "n * value AS mass"),
        group_cols,
        ["value"],
        ["n", "mass"],
    )


def quantile(probability: float) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the linearly interpolated value at (n - 1) * probability."""
    numerator, denominator = as_fraction(probability).as_integer_ratio()
    position = f"(n_total - 1) * {numerator} DIV {denominator}"
    lower = f"max(IF(n_before <= {position}, value, NULL))"
    upper = f"max(IF(n_before <= {position} + 1, value, NULL))"
    fraction = f"((max(n_total) - 1) * {numerator} % {denominator}) / {denominator}"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({fraction})")


def summarize_value_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's count, mean, sample standard deviation, min, max and exact quartiles from value counts."""
    sum_of_squares = (
        "IF(count(*) = 1, 0, sum(n * pow(value - mass_total / n_total, 2)))"
    )
    return (
        with_cumulative_counts(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n) AS value_count"),
            F.expr("sum(mass) / sum(n) AS mean"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std"),
            F.expr("min(value) AS min_value"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
            F.expr("max(value) AS max_value"),
        )
    )


def describe_measures(df: DataFrame, measures: Measures, label_col: str) -> DataFrame:
    """Compute summary statistics for each measure. A measure with no values has count 0 and null statistics."""
    summary_df = summarize_value_counts(
        value_counts(unpivot_measures(df, measures, label_col), [label_col]),
        [label_col],
    )
    return fill_missing_labels(
        summary_df, label_col, list(measures), zeros=["value_count"]
    )


def fill_missing_labels(
    summary_df: DataFrame, label_col: str, labels: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Add a row for each label missing from the summary, with 0 in the ``zeros`` columns and null elsewhere."""
    values_sql = ", ".join(f"({sql_text(label)})" for label in labels)
    labels_df = summary_df.sparkSession.sql(
        f"VALUES {values_sql} AS labels({label_col})"
    )
    # Safe to broadcast: the summary has at most one row per label.
    return labels_df.join(F.broadcast(summary_df), label_col, "left").fillna(
        0, list(zeros)
    )


def approximate_quantiles(
    values_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per group in a single pass, with a rank error of at most n / ``accuracy``."""
    probabilities_sql = ", ".join(
        sql_double(percentile / 100) for percentile in percentiles
    )
    return (
        values_df.filter(is_finite("value"))
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"percentile_approx(value, array({probabilities_sql}), {accuracy}) AS estimates"
            ),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select(*group_cols, "percent", "value_count", "estimate")
    )


def box_stats(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within the fences) and outlier counts from value counts."""
    margin = f"{sql_double(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    box_cols = [*group_cols, "value_count", "q1", "median", "q3"]
    fences_df = summarize_value_counts(counts_df, group_cols).selectExpr(
        *box_cols, f"q1 - {margin} AS fence_low", f"q3 + {margin} AS fence_high"
    )
    return (
        counts_df.join(write_scratch_table(fences_df, "boxes"), list(group_cols))
        .groupBy(*box_cols)
        .agg(
            F.expr(
                "least(q1, min(IF(value >= fence_low, value, NULL))) AS whisker_low"
            ),
            F.expr(
                "greatest(q3, max(IF(value <= fence_high, value, NULL))) AS whisker_high"
            ),
            F.expr("sum(IF(value < fence_low, n, 0)) AS outliers_low"),
            F.expr("sum(IF(value > fence_high, n, 0)) AS outliers_high"),
        )
    )


def histogram(
    values_df: DataFrame, group_cols: Sequence[str], num_bins: int, count_col: str
) -> DataFrame:
    """Count finite values in equal-width bins over each group's range, including empty bins.

    Bins include their lower edge, and the last bin also includes the maximum. A constant group gets a range of width 1.
    """
    values_df = materialize(
        values_df.filter(is_finite("value")).select(*group_cols, "value")
    )
    margin = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(*group_cols).agg(
        F.expr(f"min(value) - {margin} AS low"),
        F.expr(f"max(value) + {margin} AS high"),
    )
    bin_expr = f"int(least(floor(try_divide({num_bins} * (value - low), high - low) + {BIN_EDGE_EPSILON}), {num_bins - 1}))"
    return (
        values_df.join(write_scratch_table(ranges_df, "ranges"), list(group_cols))
        .groupBy(*group_cols, "low", "high", F.expr(f"{bin_expr} AS bin_idx"))
        .agg(F.expr("count(*) AS n"))
        .groupBy(*group_cols, "low", "high")
        .agg(
            F.expr("map_from_entries(collect_list(struct(bin_idx, n))) AS filled_bins")
        )
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin_idx")
        .selectExpr(
            *group_cols,
            "bin_idx",
            f"low + (high - low) * bin_idx / {num_bins} AS bin_low",
            f"low + (high - low) * (bin_idx + 1) / {num_bins} AS bin_high",
            f"coalesce(try_element_at(filled_bins, bin_idx), 0) AS {count_col}",
        )
    )


def kernel_density(
    values_df: DataFrame, num_points: int = 200, histogram_bins: int = 100
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth on an evenly spaced grid from minimum to maximum.

    Each value contributes only to the grid points within the kernel's cutoff radius, which shrinks as the data grows.
    ``scaled_count`` is scaled to match a histogram's height. Returns no rows for fewer than two distinct values.
    """
    spark = values_df.sparkSession
    values_df = materialize(values_df.filter(is_finite("value")).select("value"))
    row_count, stddev, low, high = values_df.selectExpr(
        "count(*)", "stddev(value)", "min(value)", "max(value)"
    ).first()
    if low == high:
        return create_empty_df(
            spark, "point_idx int, position double, density double, scaled_count double"
        )

    bandwidth = stddev * row_count**-0.2
    step = (high - low) / (num_points - 1)
    radius = sql_double(_KERNEL_CUTOFF * bandwidth / step)
    nearby_points = f"sequence(greatest(floor(at - {radius}), 0), least(ceil(at + {radius}), {num_points - 1}))"
    contributions_df = (
        values_df.selectExpr(f"(value - {sql_double(low)}) / {sql_double(step)} AS at")
        .selectExpr("at", f"explode({nearby_points}) AS point")
        .selectExpr(
            "point",
            f"exp(-pow((point - at) * {sql_double(step / bandwidth)}, 2) / 2) AS height",
        )
    )
    grid_df = spark.range(num_points, numPartitions=1).selectExpr(
        "id AS point", "0D AS height"
    )
    return (
        contributions_df.unionByName(grid_df)
        .groupBy("point")
        .agg(
            (F.sum("height") / (row_count * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            )
        )
        .selectExpr(
            "int(point) AS point_idx",
            f"{sql_double(low)} + point * {sql_double(step)} AS position",
            "density",
            f"density * {sql_double(row_count * (high - low) / histogram_bins)} AS scaled_count",
        )
    )
