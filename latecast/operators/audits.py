"""Data quality audits that show where joins drop or duplicate rows. They read only key columns."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.delivery import is_delivered
from latecast.operators.lookups import prepare_for_skew_join
from latecast.sources.schemas import DATASET_SCHEMAS
from latecast.sources.shop import Shop

# Join key -> relationship name -> (source table, target table).
FOREIGN_KEYS = {
    "order_id": {
        "item_order": ("order_items", "shop_orders"),
        "order_item": ("shop_orders", "order_items"),
        "order_review": ("shop_orders", "order_reviews"),
        "order_payment": ("shop_orders", "order_payments"),
    },
    "seller_id": {"item_seller": ("order_items", "sellers")},
    "product_id": {"item_product": ("order_items", "products")},
    "customer_id": {"order_customer": ("shop_orders", "customers")},
    "zip_code_prefix": {
        "seller_zip": ("sellers", "geolocation"),
        "customer_zip": ("customers", "geolocation"),
    },
}


def unmatched_keys(catalog: Shop) -> DataFrame:
    """Count the rows with null, matched and unmatched keys for each foreign key relationship."""
    return reduce(
        DataFrame.unionByName,
        (_audit_foreign_keys(catalog, key, rels) for key, rels in FOREIGN_KEYS.items()),
    )


def _audit_foreign_keys(
    catalog: Shop, join_key: str, relationships: dict[str, tuple[str, str]]
) -> DataFrame:
    """Audit all relationships on a join key with one aggregation that counts rows per key value in every table."""
    tables = sorted(
        {table for table_pair in relationships.values() for table in table_pair}
    )

    def select_keys(table: str) -> DataFrame:
        key_col = next(
            name for name in DATASET_SCHEMAS[table] if name.endswith(join_key)
        )
        return catalog[table].selectExpr(
            f"{key_col} AS key", *(f"{int(t == table)} AS {t}" for t in tables)
        )

    def build_metrics_expr(relationship: str) -> str:
        source, target = relationships[relationship]
        conditions = (
            "true",
            "key IS NULL",
            f"key IS NOT NULL AND {target} > 0",
            f"key IS NOT NULL AND {target} = 0",
        )
        sums_sql = ", ".join(
            f"coalesce(sum(IF({condition}, {source}, 0)), 0)"
            for condition in conditions
        )
        return f"struct('{relationship}', {sums_sql})"

    return (
        reduce(DataFrame.unionByName, map(select_keys, tables))
        .groupBy("key")
        .agg(*(F.expr(f"sum({table}) AS {table}") for table in tables))
        .selectExpr(
            f"array({', '.join(map(build_metrics_expr, relationships))}) AS figures"
        )
        .selectExpr(
            "inline(figures) AS (link, row_count, null_keys, matched, unmatched)"
        )
    )


def audit_row_counts(catalog: Shop) -> DataFrame:
    """Count rows per source table, after each master table join, and in the labelled and unlabelled subsets.

    Reviews, payments and geolocation are reduced to one row per key, so their joins preserve the row count. The
    customer, seller and product joins fan out by the number of matching rows, so only per-key counts are needed.
    """

    def count_by_key(
        df: DataFrame, key: str, alias: str, threshold: int = 0
    ) -> DataFrame:
        return prepare_for_skew_join(
            df.groupBy(key)
            .agg(F.expr(f"count(*) AS {alias}"))
            .filter(f"{alias} > {threshold}"),
            key,
        )

    orders_df = catalog["shop_orders"].join(
        count_by_key(catalog["customers"], "customer_id", "customers"),
        "customer_id",
        "left",
    )
    items_df = (
        catalog["order_items"]
        .join(
            count_by_key(
                catalog["sellers"].distinct(), "seller_id", "sellers", threshold=1
            ),
            "seller_id",
            "left",
        )
        .join(
            count_by_key(
                catalog["products"].distinct(), "product_id", "products", threshold=1
            ),
            "product_id",
            "left",
        )
        .join(orders_df.withColumn("delivered", is_delivered()), "order_id")
        .fillna({"customers": 0, "sellers": 1, "products": 1})
    )
    total_fanout = "customers * sellers * products"
    fanout_by_stage = {
        "join_items": "1",
        "join_customers": "customers",
        "join_reviews": "customers",
        "join_sellers": "customers * sellers",
        "join_products": total_fanout,
        "join_payments": total_fanout,
        "join_seller_geo": total_fanout,
        "join_customer_geo": total_fanout,
        "labelled": f"IF(delivered, {total_fanout}, 0)",
        "unlabelled": f"IF(delivered, 0, {total_fanout})",
    }
    stages_sql = ", ".join(
        f"'{stage}', coalesce(sum({fanout}), 0)"
        for stage, fanout in fanout_by_stage.items()
    )
    join_counts_df = items_df.selectExpr(f"map({stages_sql}) AS stages").selectExpr(
        "explode(stages) AS (stage, row_count)"
    )
    source_count_dfs = (
        catalog[name].selectExpr(f"'{name}' AS stage", "count(*) AS row_count")
        for name in DATASET_SCHEMAS
    )
    return reduce(DataFrame.unionByName, [*source_count_dfs, join_counts_df])
