"""Helpers for building small test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.sources.scratch import write_scratch_table

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})


def create_docs(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Write (doc_id, text) or (doc_id, text, source) rows to a three-file scratch table and return it."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return write_scratch_table(spark.createDataFrame(table).repartition(3), "corpus")


def create_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents table from the texts, with sequential IDs starting at 0."""
    return create_docs(spark, enumerate(texts))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text from synthetic words to avoid accidental overlap between texts."""
    syllables = "ba ke li mo nu pa re si to vu".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced by synthetic ones."""
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' temporary columns, need escaping, or have a map type."""
    names = "id key row site bucket count size rank total first_id digest _value0 _found0 _wanted0 _kept0 a.b `".split()
    return docs.withColumns(
        {
            **{name: F.lit(name) for name in names},
            "tags": F.create_map(F.lit("k"), F.lit(1)),
        }
    )
