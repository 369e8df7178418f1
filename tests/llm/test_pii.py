"""Tests for PII redaction: rules are checked against reference regexes, and the model on held-out examples.

All addresses and numbers are synthetic test data.
"""

import random

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from latecast.llm.pii import PiiModel, Trees, redact_personal_data
from latecast.llm.pii_candidates import find_candidates
from latecast.llm.pii_examples import generate_synthetic_examples
from tests.llm import plain
from tests.llm.support import collect_sorted_by_id, create_corpus

EXPECTED_REDACTIONS = {
    "é😀 write to jo.doe@mail.example.com, or 10.0.0.255.": "é😀 write to [EMAIL], or [IP].",
    "pay with 4111 1111 1111 1111 and call +44 20 7946 0958": "pay with [CARD] and call [PHONE]",
    "I am jane [at] example [dot] org these days": "I am [EMAIL] these days",
    "our office is on (415) 555-0132 until noon": "our office is on [PHONE] until noon",
    "phone: 555-0132": "phone: [PHONE]",
    "seen at 198[.]51[.]100[.]7 and 2001:db8:85a3::8a2e:7334 today": "seen at [IP] and [IP] today",
    "my card is 4111.1111.1111.1111 thanks": "my card is [CARD] thanks",
}
NON_PII_TEXTS = [
    "order 555-0132 left on 2021-03-14 at 12:30:05",
    "ISBN 978-3-1614-8410-0, total 1,234,567.89",
    "the years 1990-2020 and the value 3.141592653",
    "look at example.com for build 10.0.19041.450",
]


def test_rules_match_reference_regexes():
    rng = random.Random(1)
    parts = [
        *"a@_é- .+()7",
        "b.c",
        "@x.y",
        "+1 ",
        "255.",
        "256.",
        "01.",
        "4111",
        "1111",
    ]
    for _ in range(5000):
        text = "".join(
            rng.choices([*parts, "4111111111111111", "1.2.3.4"], k=rng.randrange(16))
        )
        assert sorted(
            span[:3] for span in find_candidates(text) if span.by_rule
        ) == sorted(plain.personal_data(text)), text


def test_redacts_based_on_format_and_context(spark, pii_model):
    rows = collect_sorted_by_id(
        redact_personal_data(
            create_corpus(spark, [*EXPECTED_REDACTIONS, *NON_PII_TEXTS, "", None]),
            pii_model,
        )
    )
    assert [row.redacted for row in rows] == [
        *EXPECTED_REDACTIONS.values(),
        *NON_PII_TEXTS,
        "",
        None,
    ]
    assert rows[0].spans[0][:4] == ("email", 12, 35, True)


def test_model_outperforms_rules_on_held_out_examples(spark, pii_model):
    examples = generate_synthetic_examples(spark, 1000, seed=7).collect()
    predictions = pii_model.find([example.text.encode() for example in examples])
    true_spans = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    predicted_spans = {
        (i, *span[:3]): span for i, spans in enumerate(predictions) for span in spans
    }
    model_only_spans = {
        key for key, span in predicted_spans.items() if not span.by_rule
    }
    assert len(true_spans & predicted_spans.keys()) > 0.95 * len(true_spans)
    assert len(true_spans & model_only_spans) > max(
        0.95 * len(model_only_spans), 0.4 * len(true_spans)
    )
    assert np.mean(
        [span.score - (key in true_spans) for key, span in predicted_spans.items()]
    ) == pytest.approx(0, abs=0.03)


def test_exported_trees_match_mllib_predictions(spark):
    features = np.random.default_rng(0).integers(0, 6, (200, 3)).astype(float)
    examples = [(float(row[0] > row[1]), Vectors.dense(row)) for row in features]
    train_df = spark.createDataFrame(examples, ["label", "features"])
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df.coalesce(1))
    expected = [2 * model.predictRaw(Vectors.dense(row))[1] for row in features]
    assert Trees.of(spark, model).log_odds(features) == pytest.approx(expected)


@pytest.mark.parametrize("unit", ["a", "7", "a.", "1.", "a@", "+1", ":", "a dot "])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert ("ip", True) in {
        (span.kind, span.by_rule)
        for span in find_candidates(unit * 50_000 + " x@y 1.2.3.4")
    }


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        PiiModel.fit(generate_synthetic_examples(spark, 0))
