"""Column names and types of the source and joined tables. Schemas are always explicit, never inferred."""

from collections.abc import Mapping

ITEM_KEY = ("order_id", "order_item_id")

# Identifies a record by its source CSV file and its position in that file.
RECORD_KEY = {"file_id": "bigint", "record_no": "bigint"}

# The eight tables that a shop exports.
DATASET_SCHEMAS = {
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {"seller_id": "string", "seller_zip_code_prefix": "bigint"},
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_type": "string",
        "payment_value": "double",
    },
    "order_reviews": {
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
}

# Datasets that use source file order as a tiebreaker. Their tables store it in the sortable src_seq column.
ORDERED_DATASETS = ("order_payments", "order_reviews", "geolocation")

TABLE_SCHEMAS = {
    **DATASET_SCHEMAS,
    **{
        name: {"src_seq": "bigint", **DATASET_SCHEMAS[name]}
        for name in ORDERED_DATASETS
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "source_files": {"file_id": "bigint", "dataset": "string", "content": "string"},
    "score_log": {
        "order_id": "string",
        "order_item_id": "bigint",
        "model_name": "string",
        "probability": "double",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
}

_ITEM_COLUMNS = {
    "order_id": "string",
    "order_item_id": "bigint",
    "order_purchase_timestamp": "timestamp_ntz",
    "order_delivered_customer_date": "timestamp_ntz",
    "order_estimated_delivery_date": "timestamp_ntz",
    "shipping_limit_date": "timestamp_ntz",
    "seller_id": "string",
    "customer_state": "string",
    "product_category_name": "string",
    "payment_type_main": "string",
    "seller_geo_city": "string",
    "seller_geo_state": "string",
    "customer_geo_city": "string",
    "customer_geo_state": "string",
    "product_weight_g": "double",
    "product_volume_cm3": "double",
    "seller_customer_distance_km": "double",
    "is_late": "int",
    "is_heavy_product": "int",
    "is_bulky_product": "int",
    "review_score": "int",
}

# The master table has one row per order item; the consolidated table has one row per delivered item.
MASTER_COLUMNS = {
    **_ITEM_COLUMNS,
    "customer_id": "string",
    "customer_unique_id": "string",
    "product_id": "string",
    "order_status": "string",
    "customer_city": "string",
    "review_comment_message": "string",
    "order_approved_at": "timestamp_ntz",
    "order_delivered_carrier_date": "timestamp_ntz",
    "price": "double",
    "freight_value": "double",
}
CONSOLIDATED_COLUMNS = {
    **_ITEM_COLUMNS,
    "estimated_delivery_dow": "int",
    "delay_days": "int",
}

# The processed table and the scored export both hold the delivered items that pass the plausibility checks.
PROCESSED_COLUMNS = {
    **CONSOLIDATED_COLUMNS,
    "purchase_month": "int",
    "purchase_dayofweek": "int",
    "purchase_hour": "int",
    "purchase_is_weekend": "int",
    "estimated_delivery_days": "int",
    "seller_dispatch_window": "double",
    "km_per_estimated_day": "double",
    "seller_late_rate": "double",
}
SCORED_COLUMNS = {**PROCESSED_COLUMNS, "delay_probability": "double"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
