"""Edge-case tests on small inputs with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from latecast.operators import evaluation
from latecast.operators.chronic import find_chronic_late_sellers
from latecast.queries import reports, tables
from tests.support import assert_same_rows, frame, write_tables

ESTIMATED_DELIVERY = datetime(2022, 3, 7)

# Per order: hours from estimated to actual delivery, hours from purchase to estimated delivery, and weight in grams.
ORDERS = {
    "nine_hours": (9, 38, 10_000.0),
    "on_the_dot": (0, 48, 10_000.5),
    "days": (49, 23, 0.0),
    "early": (-30, -1, None),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    payments = ["voucher", "boleto", "boleto", "voucher", "debit_card"]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        shop_orders=[
            {
                "order_id": order_id,
                "customer_id": "c",
                "order_purchase_timestamp": ESTIMATED_DELIVERY
                - timedelta(hours=lead_hours),
                "order_estimated_delivery_date": ESTIMATED_DELIVERY,
                "order_delivered_customer_date": ESTIMATED_DELIVERY
                + timedelta(hours=delay_hours),
            }
            for order_id, (delay_hours, lead_hours, _) in ORDERS.items()
        ],
        order_items=[
            {"order_id": order_id, "order_item_id": 1, "product_id": order_id}
            for order_id in ORDERS
        ],
        products=[
            {"product_id": order_id, "product_weight_g": grams}
            for order_id, (_, _, grams) in ORDERS.items()
        ],
        customers=[{"customer_id": "c"}],
        order_payments=[
            {"src_seq": i, "order_id": "days", "payment_type": method}
            for i, method in enumerate(payments)
        ],
        order_reviews=[
            {
                "src_seq": 9,
                "order_id": "days",
                "review_score": 1,
                "review_answer_timestamp": ESTIMATED_DELIVERY,
            },
            {
                "src_seq": 2,
                "order_id": "days",
                "review_score": 5,
                "review_answer_timestamp": datetime(2023, 1, 1),
            },
        ],
    )


def test_item_can_be_late_with_zero_delay_days(spark, shop):
    df = tables.consolidated_base(spark, shop).select(
        "order_id", "is_late", "delay_days", "estimated_delivery_dow"
    )
    assert_same_rows(
        df,
        [
            ("nine_hours", 1, 0, 0),
            ("on_the_dot", 0, 0, 0),
            ("days", 1, 2, 0),
            ("early", 0, 0, 0),
        ],
    )


def test_estimated_delivery_days_are_rounded_down(spark, shop):
    df = tables.deadline_features(spark, shop).select(
        "order_id", "estimated_delivery_days", "purchase_is_weekend"
    )
    assert_same_rows(
        df,
        [("nine_hours", 1, 1), ("on_the_dot", 2, 1), ("days", 0, 1), ("early", -1, 0)],
    )


def test_buckets_include_upper_bound_and_first_bucket_includes_zero(spark, shop):
    buckets_df = reports.late_by_product_size(spark, shop).select(
        "bucket_idx", "total_orders", "late_orders"
    )
    assert_same_rows(buckets_df, [(0, 2, 2), (1, 1, 0)])


def test_file_order_breaks_payment_ties_and_determines_last_review(spark, shop):
    assert_same_rows(
        tables.dominant_payment(spark, shop).select("payment_type_main"), [("voucher",)]
    )
    assert_same_rows(
        tables.last_review_per_order(spark, shop).select("review_score"), [(1,)]
    )


def test_auc_and_best_f1_handle_tied_scores(spark):
    rows = [("m", 1, 0.9), ("m", 1, 0.5), ("m", 0, 0.5), ("m", 0, 0.1)]
    scored_df = frame(spark, "model_name string, is_late int, probability double", rows)
    assert evaluation.roc_auc(scored_df).first().auc == 3.5 / 4
    best = evaluation.best_f1_threshold(
        evaluation.cumulative_counts_by_score(scored_df)
    ).first()
    assert (best.threshold, best.late_f1) == (0.5, pytest.approx(0.8))


def test_seller_with_single_late_period_is_not_chronic(spark):
    late_flags_by_seller = {
        "always": [1, 0] * 20,
        "spell": [1] * 20 + [0] * 20,
        "good": [0] * 119,
        "small": [0],
    }
    items = [
        (seller, f"{seller}{day}", ESTIMATED_DELIVERY + timedelta(days=day), is_late)
        for seller, late_flags in late_flags_by_seller.items()
        for day, is_late in enumerate(late_flags)
    ]
    schema = "seller_id string, order_id string, order_purchase_timestamp timestamp_ntz, is_late int"
    z_score = (20 - 8) / 6.4**0.5
    assert_same_rows(
        find_chronic_late_sellers(frame(spark, schema, items + items[:3])),
        [
            ("always", 40, 20, 0.2, 0.5, z_score, 0.5, 0.5, True),
            ("spell", 40, 20, 0.2, 0.5, z_score, 1.0, 0.0, False),
            ("good", 119, 0, 0.2, 0.0, -(119**0.5) / 2, 0.0, 0.0, False),
        ],
    )
