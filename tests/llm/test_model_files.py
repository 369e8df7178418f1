"""Tests for saving and loading models. The phone number, key and insult are synthetic test data."""

import pytest

from latecast.llm.model_files import load_model, save_model
from latecast.llm.pii import redact_personal_data
from latecast.llm.secret_scan import SecretModel, redact_secrets
from latecast.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.support import collect_sorted_by_id, create_corpus

OPERATORS = {
    "pii_model": redact_personal_data,
    "secret_model": redact_secrets,
    "grammar": score_toxicity,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_save_load_round_trip_preserves_scores(spark, request, tmp_path, name):
    model = request.getfixturevalue(name)
    path = str(tmp_path / "model.json")
    save_model(spark, model, path)
    docs = create_corpus(
        spark,
        [
            "You idiot, call (415) 555-0132 about q7Zk2VxP9mWb4RtY8cLj3HnF",
            "nothing here",
            None,
        ],
    )
    before, after = (
        collect_sorted_by_id(OPERATORS[name](docs, m))
        for m in (model, load_model(spark, type(model), path))
    )
    assert after == before
    assert before[0][-2] != before[1][-2]


def test_rejects_overwrite_and_wrong_model_type(spark, grammar, tmp_path):
    path = str(tmp_path / "model.json")
    save_model(spark, grammar, path)
    with pytest.raises(FileExistsError):
        save_model(spark, grammar, path)
    with pytest.raises(ValueError, match="no SecretModel"):
        load_model(spark, SecretModel, path)
    assert load_model(spark, ToxicityModel, path) == grammar
