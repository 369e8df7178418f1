"""Generate a small synthetic shop dataset with a high rate of edge cases.

It covers nulls, ties, bucket boundary values, NaN and infinities, timestamps in a daylight-saving gap, orphaned
foreign keys, and skew: one order, seller, customer and zip prefix each account for about a third of their rows.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables

EDGE_CASE_TEXTS = [
    "a",
    "A",
    "a ",
    " a",
    "",
    "é",
    "é",
    "😡",
    "￮",
    'say "hi", ok',
    "two\nlines",
    "back\\",
    "nan",
]
INVALID_FLOATS = [None, math.nan, math.inf, -math.inf]


def write_edge_case_shop(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def sample_foreign_key(valid_keys: list, orphan_key):
        return (
            valid_keys[0]
            if rng.random() < 0.33
            else rng.choice([*valid_keys, *valid_keys, orphan_key, None])
        )

    def sample_float(*candidates: float) -> float | None:
        return (
            rng.choice(INVALID_FLOATS)
            if rng.random() < 0.12
            else float(rng.choice(candidates))
        )

    def with_random_src_seq(rows: list[dict]) -> list[dict]:
        return [
            {**row, "src_seq": seq}
            for row, seq in zip(rows, rng.sample(range(5000), len(rows)))
        ]

    zip_prefixes = list(range(100, 125))
    ids = {
        entity: [f"{entity}{n}" for n in range(size)]
        for entity, size in {"o": 260, "c": 60, "s": 7, "p": 40}.items()
    }
    start = datetime(2021, 3, 14, 2, 30)

    orders = []
    for order_id in ids["o"]:
        days = rng.choice([0, 1, 2, 9, 12, 30, 238, 365, 470])
        purchased = start + timedelta(days=days, hours=rng.choice([0, 0, 21.5]))
        estimated = purchased.replace(hour=0, minute=0) + timedelta(
            days=rng.choice([-1, 0, 1, 3, 10, 10, 21, 21])
        )
        delivered = rng.choice([estimated, estimated, purchased]) + timedelta(
            days=rng.choice([-2, -1, -1, 0, 0, 1, 7]),
            microseconds=rng.choice([0, 0, -1, 1]),
        )
        inject_null = (lambda value: value) if order_id == "o0" else maybe_null
        orders.append(
            {
                "order_id": order_id,
                "customer_id": (
                    "c1" if order_id == "o0" else sample_foreign_key(ids["c"], "nobody")
                ),
                "order_status": maybe_null(rng.choice(["delivered", "canceled"])),
                "order_purchase_timestamp": inject_null(purchased),
                "order_delivered_customer_date": inject_null(inject_null(delivered)),
                "order_estimated_delivery_date": inject_null(estimated),
            }
        )
    items = [
        {
            "order_id": sample_foreign_key(ids["o"], "lost") or "lost",
            "order_item_id": item_id,
            "product_id": sample_foreign_key(ids["p"], "nothing"),
            "seller_id": sample_foreign_key(ids["s"], "unlisted"),
            "shipping_limit_date": maybe_null(
                start + timedelta(days=rng.randrange(500), minutes=rng.choice([0, 30]))
            ),
            "price": sample_float(5, 5, 5, 9.9, rng.uniform(1, 500)),
            "freight_value": sample_float(0, 0, 0, 0, 7.5),
        }
        for item_id in range(1, 800)
    ]
    customers = [
        {
            "customer_id": customer_id,
            "customer_unique_id": maybe_null(rng.choice(EDGE_CASE_TEXTS)),
            "customer_zip_code_prefix": sample_foreign_key(zip_prefixes, 999),
            "customer_city": maybe_null(rng.choice(EDGE_CASE_TEXTS)),
            "customer_state": maybe_null(rng.choice(EDGE_CASE_TEXTS)),
        }
        for customer_id in ids["c"]
    ]
    sellers = [
        {"seller_id": seller_id, "seller_zip_code_prefix": prefix}
        for seller_id, prefix in zip(ids["s"], [100, 101, 102, 103, 124, 999, None])
    ]
    products = [
        {
            "product_id": product_id,
            "product_category_name": maybe_null(rng.choice(EDGE_CASE_TEXTS)),
            "product_weight_g": sample_float(-1, 0, 300, 10_000, 10_001, 42_000),
            "product_length_cm": sample_float(10, 50, 100),
            "product_height_cm": sample_float(-1, 0, 5, 10, 10, 100),
            "product_width_cm": sample_float(10, 10, 20.5),
        }
        for product_id in ids["p"]
    ]
    payments = [
        {
            "order_id": sample_foreign_key(ids["o"], "lost"),
            "payment_type": rng.choice([None, "voucher", "Voucher", "boleto", ""]),
        }
        for _ in range(700)
    ]
    reviews = [
        {
            "order_id": sample_foreign_key(ids["o"], "lost"),
            "review_score": maybe_null(rng.randint(0, 5)),
            "review_comment_message": rng.choice(
                [None, rng.choice(EDGE_CASE_TEXTS), "late " * rng.randrange(700)]
            ),
            "review_answer_timestamp": maybe_null(
                start + timedelta(days=rng.randrange(700))
            ),
        }
        for _ in range(500)
    ]
    geolocations = [
        {
            "geolocation_zip_code_prefix": prefix,
            "geolocation_lat": sample_float(
                120 if prefix == 124 else -rng.uniform(15, 25)
            ),
            "geolocation_lng": sample_float(
                -rng.uniform(40, 50) + 360 * (prefix == 103)
            ),
            "geolocation_city": rng.choice([None, *EDGE_CASE_TEXTS]),
            "geolocation_state": rng.choice([None, *EDGE_CASE_TEXTS[:5]]),
        }
        for prefix in (sample_foreign_key(zip_prefixes, 998) for _ in range(130))
    ]
    scores = [
        {
            "order_id": sample_foreign_key(ids["o"], "lost"),
            "model_name": maybe_null(name),
            "probability": sample_float(
                *{"flat": [0.5], "coarse": [0, -0.0, 0.3, 0.5, 0.65, 1]}.get(
                    name, [rng.random()]
                )
            ),
        }
        for name in ["flat", "coarse", "fine", "Fine"] * 150
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(20)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        *([value] + [1.0] * 63 for value in INVALID_FLOATS),
    ]
    return write_tables(
        folder,
        shop_orders=orders,
        order_items=items,
        customers=customers,
        sellers=sellers + sellers[:3],
        products=products + products[:15],
        order_payments=with_random_src_seq(payments),
        order_reviews=with_random_src_seq(reviews),
        geolocation=with_random_src_seq(geolocations),
        category_translation=[
            {"product_category_name": "a", "product_category_name_english": "first"}
        ],
        score_log=[
            *scores,
            *scores[:50],
            {"order_id": "o0", "model_name": "one_class", "probability": 0.7},
        ],
        embeddings=[
            {"vec_id": vec_id, "embedding": v}
            for vec_id, v in enumerate(vectors + vectors[:5] + invalid_vectors)
        ],
    )
