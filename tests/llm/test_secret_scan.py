"""Tests for secret scanning: rules are checked against reference regexes, and the Markov models on unseen strings.

All keys and passwords are synthetic test data.
"""

import base64
import random

import pyspark.ml.classification
import pyspark.sql.functions

from latecast.llm.secret_scan import SecretModel, redact_secrets
from tests.llm import plain
from tests.llm.support import collect_sorted_by_id, create_corpus


def test_rules_match_reference_regexes(spark, secret_model):
    rng = random.Random(2)
    parts = [
        "PassWord",
        "api_key",
        "apikey",
        "to\N{KELVIN SIGN}en",
        "ſecret",
        "token",
        *"\"' :=é😀\nX-",
    ]
    parts += ["AKIA", "ABCDEF12", "0123abcd" * 2]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    rows = collect_sorted_by_id(
        redact_secrets(create_corpus(spark, texts), secret_model)
    )
    assert [[span[:3] for span in row.spans if span.by_rule] for row in rows] == list(
        map(plain.secrets, texts)
    )
    assert {span.kind for row in rows for span in row.spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_model_distinguishes_unseen_keys_from_code_identifiers(spark, secret_model):
    rng = random.Random(3)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(rng.choice([15, 30]))).decode()
        for encode in encoders
        for _ in range(100)
    ]
    namespaces = (
        pyspark.sql.functions,
        pyspark.ml.classification,
        pyspark.ml.classification.GBTClassifier,
    )
    non_secrets = [
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    ]
    non_secrets += ["x" * 40, "-" * 80, "4111111111111111", "docs/2021-03-14/index"]
    flagged = [
        bool(row.spans)
        for row in collect_sorted_by_id(
            redact_secrets(create_corpus(spark, keys + non_secrets), secret_model)
        )
    ]
    assert sum(flagged[: len(keys)]) >= 0.97 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.02 * len(non_secrets) and not any(
        flagged[-4:]
    )


def test_redacts_secrets_using_code_point_offsets(spark, secret_model):
    texts = [
        "😀é Password = 'hunter2hunter2' and q7Zk2VxP9mWb4RtY8cLj3HnF.",
        "nothing here",
        "",
        None,
    ]
    rows = collect_sorted_by_id(
        redact_secrets(create_corpus(spark, texts), secret_model)
    )
    assert [row.redacted for row in rows] == ["😀é [ASSIGN]' and [RANDOM].", *texts[1:]]
    assert [span[:4] for span in rows[0].spans] == [
        ("assign", 3, 29, True),
        ("random", 35, 59, False),
    ]


def test_model_learns_from_custom_labels(spark):
    examples = [
        ("ab" * 20, True),
        ("xy" * 20, False),
        (None, True),
        ("", False),
        ("zz", None),
    ]
    model = SecretModel.fit(
        spark.createDataFrame(examples, "token string, is_secret boolean")
    )
    rows = collect_sorted_by_id(
        redact_secrets(create_corpus(spark, ["ab" * 9, "xy" * 9]), model)
    )
    assert [row.redacted for row in rows] == ["[RANDOM]", "xy" * 9]
