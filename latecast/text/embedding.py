"""Distributed text embedding. Model inference dominates the cost, so texts are deduplicated before encoding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.concurrency import get_shuffle_partitions, repartition_for_parallelism
from latecast.functions.matrices import to_vectors
from latecast.sources.scratch import materialize
from latecast.text.encoders import BATCH_SIZE, TextEncoder, embed_texts
from latecast.text.svd import NUM_COMPONENTS, TruncatedSvd, expand_components

COMMENT_COLUMN = "review_comment_message"

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# A language model takes a few minutes to encode this many comments on one core.
_TEXTS_PER_TASK = 20_000
_KEY_BYTES = 32
_SALTS_PER_PARTITION = 8


def _hash_text(text: Column) -> Column:
    return F.unhex(F.sha2(text, 8 * _KEY_BYTES))


def _with_text_key(rows: DataFrame, column: str) -> DataFrame:
    """Add a hash of the text as a join key, to avoid shuffling long comments with every item."""
    return rows.withColumn("_text_key", _hash_text(F.coalesce(column, F.lit(""))))


@dataclass(frozen=True)
class EmbeddedTexts:
    """Embeddings of the distinct texts in one column of a table. Nulls are treated as empty strings."""

    column: str
    encoder: TextEncoder
    vectors: DataFrame
    count: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        column: str,
        encoder: TextEncoder,
        batch_size: int = BATCH_SIZE,
        whole_text: bool = True,
    ) -> EmbeddedTexts:
        """Encode each distinct text and materialize its embedding and occurrence count."""

        @F.arrow_udf("array<float>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield to_vectors(
                    embed_texts(encoder, batch.to_pylist(), batch_size, whole_text)
                )

        text_counts = rows.groupBy(F.expr(f"coalesce({column}, '') AS text")).agg(
            F.expr("count(*) AS occurrences")
        )
        texts_df = materialize(_with_text_key(text_counts, "text"))
        count = texts_df.count()
        repartitioned_df = repartition_for_parallelism(
            texts_df, count // _TEXTS_PER_TASK, "_text_key"
        )
        vectors = materialize(
            repartitioned_df.select(
                "_text_key", "occurrences", embed("text").alias("embedding")
            )
        )
        return cls(column, encoder, vectors, count)

    def with_embedding(self, rows: DataFrame) -> DataFrame:
        """Add the ``encoder`` name and ``embedding`` columns to rows of the source table."""
        return self._join(
            rows,
            self.vectors.drop("occurrences"),
            bytes_per_text=4 * self.encoder.width,
        )

    def with_components(
        self, rows: DataFrame, num_components: int = NUM_COMPONENTS
    ) -> DataFrame:
        """Add ``has_comment``, the ``encoder`` name and validated SVD components to rows of the source table.

        Texts are weighted by occurrence count, which is equivalent to fitting the SVD on one vector per source row.
        """
        svd = TruncatedSvd.fit(
            self.vectors,
            "embedding",
            self.encoder.width,
            num_components,
            weight="occurrences",
        )
        reduced_df = self.vectors.select(
            "_text_key", svd.project("embedding").alias("reduced")
        )
        flagged_df = rows.selectExpr(
            "*", f"int({self.column} IS NOT NULL) AS has_comment"
        )
        return self._join(
            flagged_df,
            expand_components(reduced_df, "reduced", num_components),
            bytes_per_text=8 * num_components,
        )

    def _join(
        self, rows: DataFrame, features_df: DataFrame, bytes_per_text: int
    ) -> DataFrame:
        """Left-join per-text features, using a broadcast join if they are small and a salted join otherwise.

        The size is estimated here because Spark assumes one element per array and could broadcast gigabytes.
        """
        keyed_df = _with_text_key(rows, self.column).withColumn(
            "encoder", F.lit(self.encoder.name)
        )
        if self.count * (_KEY_BYTES + bytes_per_text) <= MAX_BROADCAST_BYTES:
            return keyed_df.join(F.broadcast(features_df), "_text_key", "left").drop(
                "_text_key"
            )

        # Most rows have no text, so salt the empty-text key. Adaptive query execution handles any other skewed keys.
        is_empty = F.col("_text_key") == _hash_text(F.lit(""))
        num_salts = F.when(
            is_empty, _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        ).otherwise(1)
        salted_df = keyed_df.withColumn("_salt", F.pmod(F.expr("hash(*)"), num_salts))
        replicated_df = features_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        # Mix the key hash into the salt: a sort-merge join sorts fastest on a high-cardinality numeric leading key.
        salted_df, replicated_df = (
            df.withColumn("_salt", F.expr("_salt ^ hash(_text_key)"))
            for df in (salted_df, replicated_df)
        )
        return salted_df.join(
            replicated_df.hint("merge"), ["_salt", "_text_key"], "left"
        ).drop("_salt", "_text_key")
