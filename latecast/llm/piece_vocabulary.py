"""Load a SentencePiece vocabulary and build the lookup tables for lattice sampling and decoding."""

import os
from dataclasses import dataclass

import numpy as np
from sentencepiece import SentencePieceProcessor

from latecast.llm.arrays import lengths_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Sentinel that marks the start of a text segment; it never occurs in a piece.
BOUNDARY_SYMBOL = 256

# Low enough that byte fallback is never sampled where a piece covers the byte, however small alpha is.
_BYTE_LOG_WEIGHT = -1000.0

# A trie node has one child per nibble value, plus one for the high bits of ``BOUNDARY_SYMBOL``. Node 0 is a dead end.
_BRANCHES = 17
_ROOT = 1


def default_model_path() -> str:
    """Return the path of the default model file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Pass a model file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of each piece id, with the word boundary marker replaced by a plain space.

    Byte-fallback ids have a NaN log-probability, and control and unknown ids map to empty bytes.
    """

    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model with byte fallback from a local file; the tables are shipped to executors with their tasks.

        A unigram model stores log-probabilities. A BPE model stores only its merge order, so they are estimated with
        Zipf's law: the piece of rank r has a probability proportional to 1 / r.
        """
        model = SentencePieceProcessor(model_file=path or default_model_path())
        ids = list(range(model.get_piece_size()))
        is_byte = np.array(model.is_byte(ids))
        if np.count_nonzero(is_byte) != 256:
            raise ValueError("Lossless encoding needs a model with byte fallback")
        is_text = ~(
            is_byte
            | model.is_control(ids)
            | model.is_unknown(ids)
            | model.is_unused(ids)
        )
        pieces = [
            (
                piece.replace("▁", " ").encode()
                if is_text_piece
                else bytes.fromhex(piece[3:-1]) if is_byte_piece else b""
            )
            for piece, is_text_piece, is_byte_piece in zip(
                model.id_to_piece(ids), is_text, is_byte
            )
        ]
        scores = np.array(model.get_score(ids))[is_text]
        if np.all(scores == np.round(scores)):
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_probabilities = np.full(len(ids), np.nan)
        log_probabilities[is_text] = scores
        return cls(pieces, log_probabilities)

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece bytes and their offsets, with a final replacement character for unknown ids."""
        pieces = [*self.pieces, "\N{REPLACEMENT CHARACTER}".encode()]
        return np.frombuffer(b"".join(pieces), np.uint8), lengths_to_offsets(
            [len(piece) for piece in pieces]
        )


class LatticeTables:
    """Lookup tables for the arcs of the piece lattice that end at each position of a text.

    These arcs are the longest piece ending there and the pieces that are its suffixes, so one id identifies them all.
    Column ``id`` of ``ids``, ``lengths`` and ``log_weights`` lists those ``counts[id]`` arcs, then zero-weight padding.
    """

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        log_weights = np.nan_to_num(
            alpha * vocabulary.log_probabilities, nan=_BYTE_LOG_WEIGHT * max(alpha, 1)
        )
        # If a piece and a fallback byte have the same bytes, the piece sorts later and takes precedence.
        piece_to_id = {
            vocabulary.pieces[piece_id]: piece_id
            for piece_id in np.argsort(log_weights, kind="stable").tolist()
        }
        piece_to_id.pop(b"", None)

        suffixes = [
            [
                piece_to_id[piece[i:]]
                for i in range(len(piece))
                if piece[i:] in piece_to_id
            ]
            for piece in vocabulary.pieces
        ]
        self.counts = np.array([len(suffix_ids) for suffix_ids in suffixes])
        max_arcs = self.counts.max()
        self.ids = np.array(
            [
                suffix_ids + [-1] * (max_arcs - len(suffix_ids))
                for suffix_ids in suffixes
            ],
            np.int32,
        ).T.copy()
        self.lengths = np.where(
            self.ids < 0,
            1,
            np.array([len(piece) for piece in vocabulary.pieces])[self.ids],
        )
        self.log_weights = np.where(self.ids < 0, -np.inf, log_weights[self.ids])

        self.inner_pairs = np.zeros(1 << 16, bool)
        self.inner_pairs[
            [
                first | second << 8
                for piece in piece_to_id
                for first, second in zip(piece, piece[1:])
            ]
        ] = True
        self._build_trie(piece_to_id)

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a trie of the reversed pieces, in which each node stores the longest piece on its path from the root."""
        children: dict[int, int] = {}
        longest_ids = [0, 0]
        for piece in sorted(piece_to_id, key=len):
            node = _ROOT
            for nibble in (
                nibble for byte in reversed(piece) for nibble in divmod(byte, 16)
            ):
                parent = node
                node = children.setdefault(node * _BRANCHES + nibble, len(longest_ids))
                if node == len(longest_ids):
                    longest_ids.append(longest_ids[parent])
            longest_ids[node] = piece_to_id[piece]
        self._children = np.zeros(len(longest_ids) * _BRANCHES, np.int32)
        self._children[list(children)] = list(children.values())
        self._longest = np.array(longest_ids, np.int32)

    def longest_pieces(self, symbols: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte. ``symbols`` must start with ``BOUNDARY_SYMBOL``."""
        deepest_nodes = np.zeros(len(symbols), np.int32)
        ends = np.flatnonzero(symbols != BOUNDARY_SYMBOL)
        nodes, depth = np.full(len(ends), _ROOT), 0
        while len(ends):
            symbol = symbols[ends - depth]
            nodes = self._children[
                self._children[nodes * _BRANCHES + (symbol >> 4)] * _BRANCHES
                + (symbol & 15)
            ]
            active = np.flatnonzero(nodes)
            ends = ends[active]
            nodes = nodes[active]
            depth = depth + 1
            deepest_nodes[ends] = nodes
        return self._longest[deepest_nodes]
