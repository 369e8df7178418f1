"""Exact Jaccard similarity self-join over a corpus, partitioned into tiles that are searched with an in-memory index.

Candidates come from prefix filtering: two similar sets must share a token in their prefixes (their rarest few tokens).
Sets with the same prefix token are assigned to one cell (a candidate group), and tokens with the same lowest eligible
text id share a cell, which limits replication. Large cells are split into chunks, and a tile is a pair of chunks from
one cell. This bounds task memory, and only matching pairs are materialized as rows. Identical texts are deduplicated
before the join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.concurrency import get_shuffle_partitions, repartition_for_parallelism
from latecast.llm.arrays import lengths_to_offsets, concat_ranges
from latecast.llm.blocks import iter_group_aligned_blocks
from latecast.llm.components import connected_components
from latecast.llm.documents import (
    column,
    document_key,
    checkpoint_to_parquet,
    unique_column_name,
    with_lookup_columns,
)
from latecast.llm.token_sets import Tokenizer, TokenSets, text_digest, build_token_sets
from latecast.llm.words import Tokens
from latecast.operators.lookups import prepare_for_skew_join

CHUNK_TOKENS = 500_000

# Fixed cost, in tokens, added to each set's weight to bound the number of small sets in a chunk.
_SET_OVERHEAD = 256
_BATCH_BYTES = 1 << 20

# Chunk pairing strategies. The first pairs adjacent chunks. The second pairs open (unresolved) chunks with all chunks,
# and settled chunks with open chunks only.
_NEIGHBOUR_CHUNKS_SQL = "IF(chunks = 1, array(chunk), filter(array(chunk - 1, chunk + 1), n -> n BETWEEN 0 AND chunks - 1))"
_OPEN_PARTNER_CHUNKS_SQL = (
    "IF(open_chunks > 0, sequence(0L, IF(is_open, chunks, open_chunks) - 1), array())"
)


class SetIndex(Protocol):
    """Candidate index over the token sets in a tile."""

    def search(self, query_idx: int) -> np.ndarray:
        """Return the indices of all earlier sets that may match set ``query_idx``, best candidates first."""


@dataclass(frozen=True)
class SetJoin:
    """Self-join that matches texts whose token sets have a Jaccard similarity of at least ``percent`` percent.

    ``index`` is built from the sets' shared tokens (rarest first), their full sizes and ``percent``. Tokens are
    compared by their 64-bit hashes. ``chunk_tokens`` affects only how the work is partitioned.

    Texts without tokens, such as null or empty texts, never match, even with their exact duplicates. Rows that share
    an id are compared by their own texts, and repeated rows count as duplicates. Null ids are ignored when choosing
    a group's lowest id.
    """

    tokenize: Tokenizer
    index: Callable[[Tokens, np.ndarray, int], SetIndex]
    percent: int
    chunk_tokens: int = CHUNK_TOKENS
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"percent must be above 0 and at most 100, not {self.percent}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add ``set_size`` and ``component_id``, the lowest id in the row's connected component."""

        def build_output_columns(match: Column) -> dict[str, Column]:
            component_id = F.when(
                match["size"] > 0, match["lowest"]["first_id"]
            ).otherwise(column(self.id_col))
            return {"set_size": match["size"], "component_id": component_id}

        return with_lookup_columns(
            docs,
            text_digest(self.text_col),
            self._text_groups(docs),
            build_output_columns,
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate by keeping each group's lowest-id row, unchanged. Rows without tokens are always kept."""
        doc_key = document_key(self.id_col, self.text_col)
        key_col = unique_column_name(docs, "key")
        key_counts = docs.groupBy(
            doc_key.alias(key_col), text_digest(self.text_col).alias("key")
        ).count()
        duplicates = (
            key_counts.join(self._text_groups(docs), "key")
            .withColumn(
                "is_lowest", F.expr(f"key = lowest.key AND {key_col}.id <=> first_id")
            )
            .filter("size > 0 AND (NOT is_lowest OR count > 1)")
        )
        # Join on the document key rather than the text digest so that heavily duplicated texts do not cause skew.
        duplicates = checkpoint_to_parquet(
            duplicates.select(key_col, "is_lowest"), "surplus"
        )
        keyed_docs = docs.withColumn(key_col, doc_key)
        deduplicated = keyed_docs.join(duplicates, key_col, "left_anti")
        repeated_keys = duplicates.filter("is_lowest")
        if not repeated_keys.isEmpty():
            deduplicated = deduplicated.unionByName(
                keyed_docs.join(repeated_keys, key_col, "left_semi").dropDuplicates(
                    [key_col]
                )
            )
        return deduplicated.drop(key_col)

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and the input rows annotated with their match counts.

        The first DataFrame has ``left_id``, ``right_id`` and ``jaccard``, with each text represented by its lowest id.
        The second adds that ``representative_id`` to each row, along with ``n_links``, the number of other rows it
        matches. A group of n near-duplicates has up to n^2 / 2 pairs; ``groups`` avoids enumerating them all.
        """
        corpus = self._token_sets(docs)
        matches = self._search(
            self._members(corpus.sets),
            _OPEN_PARTNER_CHUNKS_SQL,
            corpus.sets,
            connect_only=False,
        )
        pairs = checkpoint_to_parquet(matches.distinct(), "links")
        for side in ("high", "low"):
            pairs = pairs.join(
                corpus.texts.drop("digest").toDF(side, f"{side}_id", f"{side}_copies"),
                side,
            )

        texts_with_size = corpus.texts.join(
            corpus.sets.select("text_id", "size"), "text_id"
        )
        degrees = (
            texts_with_size.selectExpr(
                "text_id", "IF(size > 0, copies - 1, 0) AS n_links"
            )
            .union(pairs.selectExpr("stack(2, high, low_copies, low, high_copies)"))
            .groupBy("text_id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        text_stats = corpus.texts.join(degrees, "text_id").withColumnRenamed(
            "digest", "key"
        )
        annotated_docs = with_lookup_columns(
            docs,
            text_digest(self.text_col),
            text_stats,
            lambda stats: {
                "representative_id": stats["first_id"],
                "n_links": stats["n_links"],
            },
        )
        sorted_ids = F.sort_array(F.array("high_id", "low_id"))
        return (
            pairs.select(
                sorted_ids[0].alias("left_id"),
                sorted_ids[1].alias("right_id"),
                "jaccard",
            ),
            annotated_docs,
        )

    def _token_sets(self, docs: DataFrame) -> TokenSets:
        return build_token_sets(
            docs, self.tokenize, self.percent, self.id_col, self.text_col
        )

    def _text_groups(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's digest (``key``), ``first_id``, ``size`` and group representative (``lowest``)."""
        corpus = self._token_sets(docs)
        texts = (
            _with_known_root(
                corpus.texts.join(corpus.sets.select("text_id", "size"), "text_id"),
                self._roots(corpus.sets),
            )
            .withColumnRenamed("digest", "key")
            .select("key", "first_id", "size", "known")
        )
        representative = F.min(
            F.struct(F.isnull("first_id").alias("lacks_id"), "first_id", "key")
        ).alias("lowest")
        return texts.join(
            prepare_for_skew_join(texts.groupBy("known").agg(representative), "known"),
            "known",
        ).drop("known")

    def _roots(self, sets: DataFrame) -> DataFrame:
        """Compute the connected components of the similarity graph, skipping pairs that are already connected.

        The first pass searches only adjacent chunks of each cell, which connects most of a large group at linear cost.
        The second compares sets outside a cell's largest component against all of its chunks, so no edge between
        components is missed.
        """
        members = self._members(sets)
        edges = self._search(members, _NEIGHBOUR_CHUNKS_SQL, sets, connect_only=True)
        roots = connected_components(
            checkpoint_to_parquet(edges.select("high", "low"), "links")
        )

        large_cell_members = members.filter("chunks > 2").select(
            "cell", "text_id", "weight"
        )
        if large_cell_members.isEmpty():
            return roots
        labelled = _with_known_root(large_cell_members, roots)
        component_weights = labelled.groupBy("cell", "known").agg(
            F.sum("weight").alias("weight")
        )
        largest_components = component_weights.groupBy("cell").agg(
            F.max(F.struct("weight", "known"))["known"].alias("largest")
        )
        flagged = labelled.join(
            prepare_for_skew_join(largest_components, "cell"), "cell"
        ).withColumn("is_open", F.expr("known != largest"))
        members = _assign_chunks(
            checkpoint_to_parquet(flagged, "cells"), self.chunk_tokens
        )
        cross_edges = checkpoint_to_parquet(
            self._search(
                members, _OPEN_PARTNER_CHUNKS_SQL, sets, connect_only=True
            ).select("high", "low"),
            "links",
        )
        return (
            roots
            if cross_edges.isEmpty()
            else connected_components(roots.union(cross_edges))
        )

    def _members(self, sets: DataFrame) -> DataFrame:
        """Assign sets to cells and chunks, initializing each set as open and in its own component."""
        members = self._cells(sets).withColumns(
            {"is_open": F.lit(True), "known": F.col("text_id")}
        )
        return checkpoint_to_parquet(
            _assign_chunks(members, self.chunk_tokens), "cells"
        )

    def _cells(self, sets: DataFrame) -> DataFrame:
        """Return ``cell``, ``text_id`` and ``weight`` rows such that any two matching sets share a cell.

        Uses positional filtering: the overlap of two sets is limited to the tokens from their rarest shared token
        onward. This gives ``reach``, the largest set size that can match at that token. The smaller set of a matching
        pair therefore always has ``reach >= size``.
        """
        percent = self.percent
        prefixes = (
            sets.filter("size(tokens) > 0")
            .selectExpr(
                "text_id",
                "size",
                "size(tokens) AS shared",
                f"posexplode(slice(tokens, 1, int(size(tokens) - ({percent} * size + 99) DIV 100 + 1))) AS (at, token)",
            )
            .withColumn(
                "reach",
                F.expr(f"(shared - at) * {100 + percent}L DIV {percent} - size"),
            )
        )
        token_cells = (
            prefixes.groupBy("token")
            .agg(
                F.count("*").alias("holders"),
                F.expr("min(text_id) FILTER (WHERE reach >= size) AS cell"),
                F.expr("min(size) FILTER (WHERE reach >= size) AS least_size"),
                F.expr("max(reach) FILTER (WHERE reach >= size) AS most_reach"),
            )
            .filter("holders > 1 AND cell IS NOT NULL")
        )
        return (
            prefixes.join(prepare_for_skew_join(token_cells, "token"), "token")
            .filter("reach >= least_size AND size <= most_reach")
            .select(
                "cell", "text_id", (F.col("shared") + _SET_OVERHEAD).alias("weight")
            )
            .distinct()
        )

    def _search(
        self,
        members: DataFrame,
        partner_chunks_sql: str,
        sets: DataFrame,
        connect_only: bool,
    ) -> DataFrame:
        """Find matches in the tiles formed by pairing each chunk with those listed by ``partner_chunks_sql``."""
        tile_id = F.xxhash64(
            "cell", F.least("chunk", "partner"), F.greatest("chunk", "partner")
        ).alias("tile")
        tiles = (
            members.withColumn("partner", F.explode(F.expr(partner_chunks_sql)))
            .select(tile_id, "text_id", "known")
            .join(sets.filter("size(tokens) > 0"), "text_id")
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_group_aligned_blocks(batches, "tile", _BATCH_BYTES):
                yield self._links_within(batch, connect_only)

        repartitioned = repartition_for_parallelism(
            tiles, get_shuffle_partitions(sets.sparkSession), "tile"
        )
        return repartitioned.sortWithinPartitions("tile").mapInArrow(
            search_partition, "high long, low long, jaccard double"
        )

    def _links_within(
        self, batch: pa.RecordBatch, connect_only: bool
    ) -> pa.RecordBatch:
        """Verify the index's candidate pairs. With ``connect_only``, skip pairs already in the same component."""
        text_ids, first_indices = np.unique(
            batch["text_id"].to_numpy(), return_index=True
        )
        batch = batch.take(first_indices)
        sizes = batch["size"].to_numpy()
        initial_roots = batch["known"].to_numpy()
        tokens = batch["tokens"].flatten()
        sets = Tokens(
            tokens.to_numpy().view(np.uint64),
            lengths_to_offsets(batch["tokens"].value_lengths().to_numpy()),
        )
        index = self.index(sets, sizes, self.percent)
        overlap_counter = _OverlapCounter(tokens, sets.offsets)

        roots, edges = initial_roots.copy(), []
        for query_idx in range(1, len(text_ids)):
            candidates = index.search(query_idx)
            batch_size = 4
            while len(candidates := candidates[roots[candidates] != roots[query_idx]]):
                candidate_batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                intersection_sizes = overlap_counter.of(query_idx, candidate_batch)
                union_sizes = (
                    sizes[query_idx] + sizes[candidate_batch] - intersection_sizes
                )
                for i in np.flatnonzero(
                    100 * intersection_sizes >= self.percent * union_sizes
                ):
                    if connect_only:
                        low, high = sorted(roots[[query_idx, candidate_batch[i]]])
                        roots[roots == high] = low
                    else:
                        edges.append(
                            (
                                text_ids[query_idx],
                                text_ids[candidate_batch[i]],
                                intersection_sizes[i] / union_sizes[i],
                            )
                        )
        if connect_only:
            edges = [
                (high, low, None)
                for high, low in set(zip(initial_roots, roots))
                if high != low
            ]
        fields = [("high", pa.int64()), ("low", pa.int64()), ("jaccard", pa.float64())]
        return pa.RecordBatch.from_struct_array(pa.array(edges, pa.struct(fields)))


class _OverlapCounter:
    """Computes exact intersection sizes between a query set and candidate sets."""

    def __init__(self, tokens: pa.Array, offsets: np.ndarray):
        encoded = tokens.dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._offsets = offsets
        self._in_query = np.zeros(len(encoded.dictionary), np.int32)

    def of(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = self._codes[
            self._offsets[query_idx] : self._offsets[query_idx + 1]
        ]
        lengths = self._offsets[candidates + 1] - self._offsets[candidates]
        self._in_query[query_codes] = 1
        is_shared = self._in_query[
            self._codes[concat_ranges(self._offsets[candidates], lengths)]
        ]
        self._in_query[query_codes] = 0
        return np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )


def _with_known_root(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``known``, the lowest ``text_id`` in the text's connected component as computed so far."""
    labelled = texts.join(roots.toDF("text_id", "known"), "text_id", "left")
    return labelled.withColumn("known", F.coalesce("known", "text_id"))


def _assign_chunks(members: DataFrame, chunk_tokens: int) -> DataFrame:
    """Add each member's ``chunk`` and its cell's count of ``chunks``. Open members go in the first ``open_chunks``."""
    chunk_counts = members.groupBy("cell").agg(
        F.expr(f"ceil(sum(IF(is_open, weight, 0)) / {chunk_tokens}) AS open_chunks"),
        F.expr(f"ceil(sum(IF(is_open, 0, weight)) / {chunk_tokens}) AS settled_chunks"),
    )
    hash_sql = "xxhash64(cell, text_id)"
    return members.join(prepare_for_skew_join(chunk_counts, "cell"), "cell").selectExpr(
        "*",
        "open_chunks + settled_chunks AS chunks",
        f"IF(is_open, pmod({hash_sql}, open_chunks), open_chunks + pmod({hash_sql}, settled_chunks)) AS chunk",
    )
