"""Profile the consolidated table and write every late-rate report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.concurrency import run_concurrently
from latecast.operators import profiling
from latecast.operators.late_rates import (
    DISTANCE_BUCKETS,
    MIN_SELLER_ITEMS,
    SIZE_BUCKETS,
    late_rate_by_dimensions,
)
from latecast.sources.tables import write_table

REPORT_COLUMNS = (
    "customer_state",
    "seller_geo_state",
    "product_category_name",
    "payment_type_main",
    "review_score",
    "seller_id",
)


def late_rate_reports(consolidated: DataFrame) -> DataFrame:
    """Compute all eleven reports in one scan and one shuffle. Bucketed reports use the bucket index as ``group_value``."""
    dimensions = {name: F.col(name) for name in REPORT_COLUMNS}
    dimensions.update(
        {
            name: buckets.index()
            for name, buckets in {"distance": DISTANCE_BUCKETS, **SIZE_BUCKETS}.items()
        }
    )
    string_dimensions = {
        name: column.cast("string") for name, column in dimensions.items()
    }
    reports_df = late_rate_by_dimensions(
        consolidated, string_dimensions, "report", "group_value"
    )
    return reports_df.filter(
        f"report != 'seller_id' OR total_orders >= {MIN_SELLER_ITEMS}"
    )


OUTPUTS = {
    "late_rates": late_rate_reports,
    "null_profile": profiling.null_profile,
    "class_balance": profiling.class_balance,
    "numeric_profile": profiling.describe_numeric,
    "text_and_time_profile": profiling.describe_text_and_time,
}


def run_exploration(
    consolidated: DataFrame, output_folder: str
) -> dict[str, DataFrame]:
    """Overwrite the ``OUTPUTS`` tables in the output folder and return them. ``late_rates`` is partitioned by report."""

    def write_output(name: str) -> DataFrame:
        partition_by = ["report"] if name == "late_rates" else []
        return write_table(
            OUTPUTS[name](consolidated), f"{output_folder}/{name}", partition_by
        )

    return dict(
        zip(OUTPUTS, run_concurrently(consolidated.sparkSession, write_output, OUTPUTS))
    )
