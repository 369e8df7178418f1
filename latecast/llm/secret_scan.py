"""Detect and redact keys, tokens and passwords.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are fit on labelled samples.
Each long token is scored by their log-likelihood ratio. Unlike entropy, this distinguishes keys from long identifiers:
both use many distinct characters, but only identifiers follow common character sequences.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.arrays import lengths_to_offsets, concat_ranges, find_true_runs
from latecast.llm.blocks import contains_pattern, iter_text_blocks
from latecast.llm.documents import text_bytes
from latecast.llm.spans import Span, decoded, with_redactions

SECRET_KINDS = ("assign", "access", "hex", "random")
MIN_TOKEN_LENGTH = 16
MIN_LOG_RATIO = 12.0

# Minimum relative weight of the lower-order model, even for frequent contexts, since no sample covers every real word.
_DOUBT = 0.3

# Symbol 0 represents any out-of-alphabet character, and the padding before the start of a token.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(chr(code)) + 1 for code in range(256))
_NUM_SYMBOLS = len(_ALPHABET) + 1

# Rule-based detectors, as (regex, minimum length of its capture group).
_RULES = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}


@dataclass(frozen=True)
class SecretModel:
    """Character trigram model storing the natural log-likelihood ratio of random strings to ordinary identifiers."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "SecretModel":
        """Fit both Markov models on rows with a ``token`` and an ``is_secret`` label. Rows with a null are ignored.

        Scales to any number of examples, since only one count per class and trigram is collected to the driver.
        """
        trigram_counts = (
            examples.filter("is_secret IS NOT NULL")
            .select(text_bytes("token").alias("text"), "is_secret")
            .mapInArrow(_count_trigrams, "cell long, count long")
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(2 * _NUM_SYMBOLS**3)
        counts[trigram_counts["cell"].to_numpy()] = trigram_counts["count"].to_numpy()
        non_secret_log_probs, secret_log_probs = map(
            _smoothed_log_probabilities,
            counts.reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS),
        )
        return cls((secret_log_probs - non_secret_log_probs).astype(np.float32).ravel())

    def score(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio of each span. Spans must be non-empty."""
        log_ratios = self.log_ratios[_trigram_ids(symbols, starts, ends)]
        return np.add.reduceat(
            log_ratios, lengths_to_offsets(ends - starts)[:-1], dtype=np.float64
        )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = MIN_TOKEN_LENGTH,
    min_log_ratio: float = MIN_LOG_RATIO,
    text_col: str = "text",
) -> DataFrame:
    """Add the ``spans`` of secrets, each with its log-likelihood ratio as ``score``, and the ``redacted`` text.

    Assignments to names like ``password``, access key ids and long hex strings are always redacted and flagged
    ``by_rule``. Any other token of at least ``min_length`` characters is classified as ``random`` if its ratio reaches
    ``min_log_ratio``. Spans are sorted by start, then kind. Null and empty texts have no spans, and null text stays
    null. Rows are processed independently, so ids and duplicate rows do not affect the result.
    """

    def find_secret_spans(texts: list[bytes]) -> list[list[Span]]:
        # Encode one byte per code point so that byte offsets equal character offsets.
        texts = [
            text if text.isascii() else decoded(text).encode("ascii", "replace")
            for text in texts
        ]
        symbols, offsets = _encode_symbols(texts)
        starts, ends = find_true_runs(symbols > 0)
        is_long = ends - starts >= min_length
        starts, ends = starts[is_long], ends[is_long]
        scores = model.score(symbols, starts, ends)

        spans_by_row: list[list[Span]] = [[] for _ in texts]
        matched_by_rule = np.zeros(len(symbols), bool)
        for row, span in _iter_rule_matches(texts):
            start = offsets[row] + span.start
            end = offsets[row] + span.end
            matched_by_rule[start:end] = True
            spans_by_row[row].append(
                span._replace(
                    score=model.score(symbols, np.array([start]), np.array([end]))[0]
                )
            )
        for token_index in np.flatnonzero(scores >= min_log_ratio):
            start = starts[token_index]
            end = ends[token_index]
            if not matched_by_rule[start:end].all():
                row = np.searchsorted(offsets, start, side="right") - 1
                spans_by_row[row].append(
                    Span(
                        "random",
                        start - offsets[row],
                        end - offsets[row],
                        False,
                        scores[token_index],
                    )
                )
        return [
            sorted(spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind)))
            for spans in spans_by_row
        ]

    return with_redactions(docs, find_secret_spans, text_col)


def _iter_rule_matches(texts: list[bytes]) -> Iterator[tuple[int, Span]]:
    for kind, (pattern, min_length) in _RULES.items():
        for row in np.flatnonzero(contains_pattern(texts, pattern)):
            for match in re.finditer(pattern.encode(), texts[row]):
                if len(match[1]) >= min_length:
                    yield row, Span(kind, *match.span(), True)


def _encode_symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts as one separator-delimited symbol array, and return it with each text's start offset."""
    symbols = np.frombuffer(b" ".join(texts).translate(_BYTE_TO_SYMBOL), np.uint8)
    return symbols, lengths_to_offsets([len(text) + 1 for text in texts])


def _trigram_ids(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the id of the trigram ending at each symbol of each span."""
    positions = concat_ranges(0, ends - starts)
    span_symbols = symbols[np.repeat(starts, ends - starts) + positions].astype(
        np.int64
    )
    return (
        np.roll(span_symbols, 2) * (positions > 1) * _NUM_SYMBOLS
        + np.roll(span_symbols, 1) * (positions > 0)
    ) * _NUM_SYMBOLS + span_symbols


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _NUM_SYMBOLS**3, np.int64)
    for block in iter_text_blocks(batches):
        symbols, offsets = _encode_symbols(block["text"].to_pylist())
        labels = np.repeat(
            block["is_secret"].to_numpy(zero_copy_only=False), np.diff(offsets) - 1
        )
        trigram_ids = _trigram_ids(symbols, offsets[:-1], offsets[1:] - 1)
        counts += np.bincount(
            labels * _NUM_SYMBOLS**3 + trigram_ids, minlength=len(counts)
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "count": counts[counts > 0]})


def _smoothed_log_probabilities(triples: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: contexts with more distinct successors give more weight to the lower-order model."""
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (triples.sum(axis=(0, 1)), triples.sum(axis=0), triples):
        totals = counts.sum(axis=-1, keepdims=True)
        backoff_weight = (
            np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
            + _DOUBT * totals
        )
        probabilities = (counts + backoff_weight * probabilities) / (
            totals + backoff_weight
        )
    return np.log(probabilities)
