"""Table profiling reports. Each scans its input once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from latecast.functions.literals import sql_name, sql_text
from latecast.operators.distributions import (
    describe_measures,
    quantile,
    value_counts,
    fill_missing_labels,
    with_cumulative_counts,
)
from latecast.operators.late_rates import RATE_COLUMNS, with_late_rate
from latecast.operators.ranking import with_rank

# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%.
_SKETCH_BITS = 15


def get_columns_of_type(rows: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of columns of the given type or its subtypes, e.g. ``NumericType``."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, data_type)
    ]


def null_profile(rows: DataFrame) -> DataFrame:
    """Return each column's type and null count. ``null_rank`` ranks columns with nulls by descending null count."""
    non_null_counts_sql = ", ".join(
        f"struct({sql_text(name)}, {sql_text(data_type)}, count({sql_name(name)}))"
        for name, data_type in rows.dtypes
    )
    profile_df = (
        rows.selectExpr(
            "count(*) AS row_count", f"array({non_null_counts_sql}) AS filled"
        )
        .selectExpr(
            "row_count", "inline(filled) AS (column_name, data_type, non_null_count)"
        )
        .selectExpr(
            "* EXCEPT (row_count)",
            "row_count - non_null_count AS null_count",
            "try_divide(row_count - non_null_count, row_count) AS null_ratio",
        )
    )
    ranked_df = with_rank(profile_df, "null_rank", F.desc("null_count"), "column_name")
    return ranked_df.withColumn(
        "null_rank", F.expr("IF(null_count > 0, null_rank, NULL)")
    )


def describe_numeric(rows: DataFrame) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of every numeric column."""
    return describe_measures(
        rows, get_columns_of_type(rows, NumericType), "column_name"
    )


def describe_text_and_time(rows: DataFrame) -> DataFrame:
    """Compute the exact cardinality of each string and timestamp column, plus its mode or time range respectively."""
    string_cols = get_columns_of_type(rows, StringType)
    timestamp_cols = get_columns_of_type(rows, TimestampNTZType)
    stack_args = [
        f"{sql_text(name)}, {sql_name(name)}, CAST(NULL AS timestamp_ntz)"
        for name in string_cols
    ]
    stack_args += [
        f"{sql_text(name)}, CAST(NULL AS string), {sql_name(name)}"
        for name in timestamp_cols
    ]
    summary_df = (
        rows.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, moment)"
        )
        .filter("text IS NOT NULL OR moment IS NOT NULL")
        .groupBy("column_name", "text", "moment")
        .agg(F.expr("count(*) AS n"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS value_count"),
            F.expr("count(*) AS distinct_count"),
            F.expr("min(struct(-n, text)).text AS top_value"),
            F.expr("max(IF(text IS NULL, NULL, n)) AS top_count"),
            F.expr("min(moment) AS earliest"),
            F.expr("max(moment) AS latest"),
        )
    )
    return fill_missing_labels(
        summary_df,
        "column_name",
        string_cols + timestamp_cols,
        zeros=["value_count", "distinct_count"],
    )


def approximate_cardinality(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count, using fixed-size HLL sketches."""

    def build_stats_sql(name: str) -> str:
        column = sql_name(name)
        # The sketch ignores empty strings, so hash the values first.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        return (
            f"struct({sql_text(name)}, count({column}), hll_sketch_estimate({sketch}))"
        )

    return rows.selectExpr(
        f"array({', '.join(map(build_stats_sql, columns))}) AS figures"
    ).selectExpr("inline(figures) AS (column_name, value_count, distinct_estimate)")


def class_balance(rows: DataFrame, weight: str = "1") -> DataFrame:
    """Count items per label, with their share of all items and of labelled items (the latter to three decimals)."""
    labelled_count_sql = "IF(is_late IS NULL, NULL, CAST(item_count AS decimal(19)))"
    return (
        rows.groupBy("is_late")
        .agg(F.expr(f"sum({weight}) AS item_count"))
        .selectExpr(
            "CASE is_late WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' ELSE 'unlabelled' END AS label",
            "item_count",
            "item_count / sum(item_count) OVER () AS share",
            f"double(bround({labelled_count_sql} / sum({labelled_count_sql}) OVER (), 3)) AS labelled_share",
        )
    )


def count_column_matches(
    rows: DataFrame, left_col: str, right_col: str, weight: str = "1"
) -> DataFrame:
    """Count the items for which two columns are equal. Nulls never match."""
    return rows.selectExpr(
        f"coalesce(sum({weight}), 0) AS item_rows",
        f"coalesce(sum(IF({left_col} = {right_col}, {weight}, 0)), 0) AS equal_rows",
    ).selectExpr("*", "try_divide(equal_rows, item_rows) AS equal_share")


def summarize_labels_and_flags(master_df: DataFrame) -> DataFrame:
    """Return a single row with counts of labels, size flags, and null distances and volumes."""
    return master_df.selectExpr(
        "count(*) AS item_rows",
        "count_if(is_late = 1) AS late_rows",
        "count_if(is_late = 0) AS on_time_rows",
        "count_if(is_late IS NULL) AS unlabelled_rows",
        "count_if(is_heavy_product = 1) AS heavy_rows",
        "count_if(is_bulky_product = 1) AS bulky_rows",
        "count(*) - count(seller_customer_distance_km) AS missing_distance",
        "count(*) - count(product_volume_cm3) AS missing_volume",
        "avg(is_late) AS late_rate",
        "avg(is_heavy_product) AS heavy_share",
        "avg(is_bulky_product) AS bulky_share",
    )


def profile_review_comments(delivered_df: DataFrame, weight: str = "1") -> DataFrame:
    """Compute the share and late rate of items with and without a review comment, plus comment length statistics."""
    lengths_df = delivered_df.selectExpr(
        "int(review_comment_message IS NOT NULL) AS has_comment",
        "double(coalesce(length(review_comment_message), 0)) AS value",
        f"{weight} AS weight",
        "is_late",
    )
    counts_df = value_counts(
        lengths_df,
        ["has_comment"],
        F.expr("sum(weight * is_late) AS late"),
        weight="weight",
    )
    totals_df = (
        with_cumulative_counts(counts_df, ["has_comment"])
        .groupBy("has_comment")
        .agg(
            F.expr("sum(n) AS total_orders"),
            F.expr("sum(late) AS late_orders"),
            quantile(0.5).alias("middle"),
            F.expr("int(max(value)) AS longest"),
        )
    )
    return with_late_rate(totals_df).selectExpr(
        "has_comment",
        *RATE_COLUMNS,
        "total_orders / sum(total_orders) OVER () AS share",
        "IF(has_comment = 1, middle, NULL) AS median_length",
        "IF(has_comment = 1, longest, NULL) AS max_length",
    )
