"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Articles and auxiliary verbs are frequent in prose but rare in menus, tables and advertisements. A signature combines
one of these anchor words with the chain of content words that follows it, so a page's signatures capture its main
content and ignore boilerplate. Fingerprints are compared by the Jaccard similarity of their signature sets.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_segment_ids
from latecast.llm.blocks import to_list_array, make_text_udf
from latecast.llm.documents import text_bytes
from latecast.llm.set_join import CHUNK_TOKENS, SetJoin
from latecast.llm.words import SPLIT_ON_PUNCTUATION, Tokens, split_words

# Articles and forms of "be", "have", "do", "can" and "will" in English, German, French and Spanish.
ANCHOR_WORDS = """
a an the am are be been is was were had has have did do does can could will would
das dem den der des die ein eine einem einen einer ist sind war hat haben wird werden
la le les un une du est sont était ont
el los las una es son está fue han
"""

# Other function words in the same languages, skipped when building a chain.
STOP_WORDS = """
and as at but by for from he i if in it its not of on or she so that their there they this to we with you
als am auch auf aus bei er für im mit nach nicht sich sie und von zu
au aux avec ce dans de en et il ne par pas pour que qui se sur
al con del lo no para por su y
"""


@dataclass(frozen=True)
class SpotSignatures:
    """Signature scheme: an anchor word followed by ``chain_length`` content words, taking every ``distance``-th one.

    Chains are truncated at the end of the text. If a text has no anchors, such as a list or a text in another
    language, every word is used as an anchor so that these texts can still be distinguished. A text without words has
    no signatures. ASCII case and punctuation are ignored.
    """

    chain_length: int = 3
    distance: int = 1
    anchors: str = ANCHOR_WORDS
    stop_words: str = STOP_WORDS

    def of(self, texts: list[bytes]) -> Tokens:
        """Return each text's distinct signatures as 64-bit hashes in ascending order."""
        function_words = split_words(
            [self.anchors.encode(), self.stop_words.encode()], SPLIT_ON_PUNCTUATION
        ).tokens
        words = split_words(texts, SPLIT_ON_PUNCTUATION).tokens
        function_word_indices = (
            pc.index_in(words.hashes, pa.array(function_words.hashes))
            .fill_null(len(function_words.hashes))
            .to_numpy()
        )
        is_anchor = function_word_indices < function_words.offsets[1]
        has_no_anchors = (
            np.diff(np.searchsorted(np.flatnonzero(is_anchor), words.offsets)) == 0
        )
        anchor_positions = np.flatnonzero(
            is_anchor | np.repeat(has_no_anchors, np.diff(words.offsets))
        )
        offsets = np.searchsorted(anchor_positions, words.offsets)

        content_positions = np.flatnonzero(
            function_word_indices == len(function_words.hashes)
        )
        content_hashes = np.append(words.hashes[content_positions], np.uint64(0))
        chain_indices = (
            np.searchsorted(content_positions, anchor_positions, side="right") - 1
        )
        content_ends = np.searchsorted(content_positions, words.offsets[1:])[
            offsets_to_segment_ids(offsets)
        ]
        signatures = words.hashes[anchor_positions]
        for _ in range(self.chain_length):
            chain_indices += self.distance
            signatures = (
                signatures * GOLDEN_RATIO_64
                + content_hashes[
                    np.where(chain_indices < content_ends, chain_indices, -1)
                ]
            )
        return Tokens(mix64(signatures), offsets).distinct()

    def fingerprint(self, text: Column) -> Column:
        """Return the signatures of a binary text column as an array of longs."""

        def fingerprint_batch(texts: list[bytes]) -> pa.Array:
            signatures = self.of(texts)
            return to_list_array(signatures.offsets, signatures.hashes.view(np.int64))

        return make_text_udf(fingerprint_batch, pa.list_(pa.int64()))(text)

    def join(
        self,
        percent: int = 75,
        chunk_tokens: int = CHUNK_TOKENS,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> SetJoin:
        """Create an exact self-join of documents whose fingerprints are at least ``percent`` percent similar."""
        return SetJoin(
            self.of, LengthPartitionedIndex, percent, chunk_tokens, id_col, text_col
        )


def with_fingerprints(
    docs: DataFrame,
    scheme: SpotSignatures = SpotSignatures(),
    text_col: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add each text's fingerprint, a deterministically ordered array of signatures, as the column ``name``.

    The fingerprint depends only on the text, so identical texts get identical fingerprints regardless of id. Null and
    empty texts get an empty array. No shuffle is required.
    """
    return docs.withColumn(name, scheme.fingerprint(text_bytes(text_col)))


def jaccard_similarity(
    left: Column, right: Column, min_similarity: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if below ``min_similarity``. Two empty arrays score 1.

    Similarity is bounded by the length ratio, so the set comparison is skipped when the lengths differ too much.
    """
    sizes = F.array_size(left), F.array_size(right)
    union_size = F.array_size(F.array_union(left, right))
    similarity = (sizes[0] + sizes[1] - union_size) / union_size
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(F.least(*sizes) / F.greatest(*sizes) < min_similarity, 0.0)
        .when(similarity >= min_similarity, similarity)
        .otherwise(0.0)
    )


class LengthPartitionedIndex:
    """Inverted index over signature sets, partitioned by set length.

    Partition boundaries are chosen so that sets can only match within the same or an adjacent partition, so a search
    probes three partitions. Only each set's prefix is indexed: its rarest signatures, up to the point where the
    remaining ones could not meet the threshold even if all of them matched.
    """

    def __init__(self, sets: Tokens, sizes: np.ndarray, percent: int):
        lower_bounds = [1]
        while lower_bounds[-1] <= sizes.max():
            lower_bounds.append(lower_bounds[-1] * 100 // percent + 1)
        self._sizes, self._percent = sizes, percent
        self._partitions = np.searchsorted(lower_bounds, sizes, side="right").tolist()
        min_overlap = -(-percent * sizes // 100)
        prefix_ranges = zip(sets.offsets[:-1], sets.offsets[1:] - min_overlap + 1)
        self._prefixes = [
            sets.hashes[start:end].tolist() for start, end in prefix_ranges
        ]
        self._holders: dict[tuple[int, int], list[int]] = defaultdict(list)
        for set_idx, (partition, prefix) in enumerate(
            zip(self._partitions, self._prefixes)
        ):
            for signature in prefix:
                self._holders[partition, signature].append(set_idx)

    def search(self, query_idx: int) -> np.ndarray:
        """Return the indices of earlier sets that pass the length filter and share a prefix signature with the query."""
        query_partition = self._partitions[query_idx]
        keys = (
            (partition, signature)
            for signature in self._prefixes[query_idx]
            for partition in (query_partition - 1, query_partition, query_partition + 1)
        )
        candidates = np.fromiter(
            set().union(*(self._holders.get(key, ()) for key in keys)), np.int64
        )
        sizes = self._sizes[candidates]
        query_size = self._sizes[query_idx]
        return candidates[
            (candidates < query_idx)
            & (
                100 * np.minimum(sizes, query_size)
                >= self._percent * np.maximum(sizes, query_size)
            )
        ]
