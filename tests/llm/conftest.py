import pyarrow.parquet as pq
import pytest

from latecast.llm.piece_vocabulary import Vocabulary
from latecast.llm.pii import MAX_EXAMPLES, PiiModel
from latecast.llm.pii_examples import generate_synthetic_examples
from latecast.llm.secret_examples import generate_labelled_tokens
from latecast.llm.secret_scan import SecretModel
from latecast.llm.toxicity import ToxicityModel
from tests.llm.support import create_corpus


@pytest.fixture(scope="session")
def documents(medium) -> list[dict]:
    """Return the sample corpus sorted by doc_id."""
    return pq.read_table(f"{medium}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def pii_model(spark) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(spark, MAX_EXAMPLES))


@pytest.fixture(scope="session")
def secret_model(spark) -> SecretModel:
    return SecretModel.fit(generate_labelled_tokens(create_corpus(spark, [])))


@pytest.fixture(scope="session")
def grammar(spark) -> ToxicityModel:
    """Return the baseline toxicity model, fitted without any labels."""
    empty_docs = create_corpus(spark, [])
    return ToxicityModel.fit(empty_docs, empty_docs.selectExpr("doc_id", "1 AS toxic"))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
