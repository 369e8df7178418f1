"""Queries that prepare items for training: encoding, splitting, imputation and class weighting."""

from pyspark.sql import DataFrame, SparkSession

from latecast.models.examples import (
    EXPLORATORY_INDICATORS,
    FINAL_INDICATORS,
    FINAL_NUMERIC,
    TARGET_ENCODED,
)
from latecast.operators import profiling, splits
from latecast.operators.encoding import (
    NullImputer,
    OneHotEncoding,
    OrdinalEncoding,
    with_out_of_fold_target_encoding,
)
from latecast.operators.joins import (
    Lookup,
    build_delivered_items,
    build_delivered_orders,
)
from latecast.operators.splits import StratifiedSplit
from latecast.queries import stages
from latecast.sources.schemas import ITEM_KEY
from latecast.sources.scratch import materialize, write_scratch_table
from latecast.sources.shop import Shop

# The categorical columns of the consolidated table.
CATEGORICAL_FEATURES = (
    "customer_state",
    "seller_geo_state",
    "customer_geo_state",
    "seller_geo_city",
    "customer_geo_city",
    "product_category_name",
    "payment_type_main",
)

# The final features that can be null.
NULLABLE_FEATURES = (
    "product_weight_g",
    "seller_customer_distance_km",
    "product_volume_cm3",
    "estimated_delivery_dow",
    "purchase_month",
    "purchase_dayofweek",
    "purchase_hour",
    "estimated_delivery_days",
    "seller_dispatch_window",
)


def _with_split(items: DataFrame) -> DataFrame:
    return StratifiedSplit.fit(items).assign(items)


def ordinal_encode(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Encode the seven categorical columns as integer codes in sorted order, and save the mapping for reuse."""
    consolidated_df = stages.build_consolidated(spark, folder, Lookup.KNOWN_AT_PURCHASE)
    items_df = write_scratch_table(
        consolidated_df.select(*ITEM_KEY, *CATEGORICAL_FEATURES), "items"
    )
    encoder = OrdinalEncoding.fit(
        items_df,
        CATEGORICAL_FEATURES,
        f"{stages.resolve_work_folder(spark, output)}/codes",
    )
    return encoder.apply(items_df, CATEGORICAL_FEATURES).drop(*CATEGORICAL_FEATURES)


def dummy_columns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """One-hot encode customer state and payment type as dense arrays, and save the category levels."""
    consolidated_df = stages.build_consolidated(spark, folder, Lookup.PAYMENT)
    items_df = materialize(consolidated_df.select(*ITEM_KEY, *EXPLORATORY_INDICATORS))
    encoder = OneHotEncoding.fit(items_df, EXPLORATORY_INDICATORS, null_is_level=False)
    encoder.save(spark, f"{stages.resolve_work_folder(spark, output)}/indicators.json")
    return items_df.select(
        *ITEM_KEY,
        encoder.dense("customer_state").alias("state_indicators"),
        encoder.dense("payment_type_main").alias("payment_indicators"),
    )


def target_encode_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode seller city, customer city and product category with their out-of-fold late rates."""
    consolidated_df = stages.build_consolidated(
        spark, folder, Lookup.ROUTE | Lookup.PRODUCT
    )
    items_df = materialize(
        consolidated_df.select(
            *ITEM_KEY, "is_late", splits.random_fold().alias("fold"), *TARGET_ENCODED
        )
    )
    return with_out_of_fold_target_encoding(items_df, TARGET_ENCODED, "fold")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each delivered item to train or test, and each training item to one of five stratified folds."""
    return _with_split(
        materialize(
            build_delivered_items(Shop.from_folder(spark, folder)).select(
                *ITEM_KEY, "is_late"
            )
        )
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split delivered items into train and test sets, with an exact 80/20 ratio within each class."""
    return stratified_folds(spark, folder).drop("fold")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training weight of each class under each scheme for correcting class imbalance."""
    return splits.build_class_weight_table(
        build_delivered_orders(Shop.from_folder(spark, folder)), weight="items"
    )


def model_input(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the final feature matrix of numeric columns and sparse one-hot features, and save the category levels."""
    dataset = stages.materialize_final_examples(spark, folder)
    encoder = dataset.space.indicators
    encoder.save(spark, f"{stages.resolve_work_folder(spark, output)}/indicators.json")
    encoded_df = encoder.with_hot_features(dataset.rows, first=len(FINAL_NUMERIC))
    feature_count_expr = f"{len(dataset.space.names)} AS feature_count"
    return encoded_df.selectExpr(
        *ITEM_KEY,
        "is_late",
        "split",
        *FINAL_NUMERIC,
        "hot_positions",
        "hot_names",
        feature_count_expr,
    )


def median_impute(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute the nullable numeric features with their training set medians, and save the medians."""
    items_df = _with_split(
        stages.build_cleaned_items(spark, folder, Lookup.ROUTE | Lookup.PRODUCT)
    )
    imputer = NullImputer.medians(items_df.filter("split = 'train'"), NULLABLE_FEATURES)
    imputer.save(spark, f"{stages.resolve_work_folder(spark, output)}/medians.json")
    return imputer.apply(items_df).select(
        *ITEM_KEY, "is_late", "split", "missing_count", *NULLABLE_FEATURES
    )


def train_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls in each final feature of the training set, showing what must be imputed for a linear model."""
    train_df = _with_split(
        stages.materialize_final_features(spark, folder).rows
    ).filter("split = 'train'")
    return profiling.null_profile(train_df.select(*FINAL_NUMERIC, *FINAL_INDICATORS))


def train_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact cardinality and mode of each categorical feature in the training set."""
    train_df = _with_split(
        stages.build_cleaned_items(spark, folder, Lookup.KNOWN_AT_PURCHASE)
    ).filter("split = 'train'")
    return profiling.describe_text_and_time(train_df.select(*FINAL_INDICATORS)).drop(
        "earliest", "latest"
    )
