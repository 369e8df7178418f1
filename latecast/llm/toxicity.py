"""Score document toxicity by matching attack patterns in each clause with a weighted finite-state grammar.

Labelled examples are used to learn the insult lexicon (``toxicity_lexicon``), fit the arc weights
(``toxicity_grammar``) and calibrate a document's total attack evidence to a probability. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latecast.concurrency import repartition_for_parallelism
from latecast.functions.hashing import DEFAULT_SEED
from latecast.functions.matrices import to_matrix
from latecast.llm.blocks import make_text_udf
from latecast.llm.calibration import fit_logistic, sigmoid
from latecast.llm.documents import (
    bounded_sample,
    column,
    checkpoint_to_parquet,
    text_bytes,
    with_derived_columns,
)
from latecast.llm.toxicity_grammar import ATTACK_FLAGS, Grammar, normalize_text
from latecast.llm.toxicity_lexicon import Lexicon, learn_lexicon
from latecast.llm.words import SPLIT_ON_WHITESPACE, split_words

DEFAULT_THRESHOLD = 0.7
MAX_EXAMPLES = 8_000

# Prior (mean, scale) for each weight. The log-odds of a document are
# bias + slope * log(1 + evidence), where evidence is scaled by (1 + size in kilobytes) to the power of "length".
_WEIGHT_PRIORS = {
    "threat": (0.3, 0.5),
    "stacked": (0.3, 0.5),
    "intended": (0.7, 0.5),
    "targeted": (0.7, 0.5),
    "negated": (-2.5, 1.0),
    "reported": (-2.0, 1.0),
    "length": (0.0, 0.2),
    "bias": (-4.0, 3.0),
    "slope": (2.5, 3.0),
}

# Row n is the indicator vector of the attack flags set in bitmask n.
_FLAG_COMBINATIONS = (
    np.arange(1 << len(ATTACK_FLAGS))[:, None] >> np.arange(len(ATTACK_FLAGS))
) & 1
_SCORE_TYPE = pa.struct([("toxicity", pa.float64()), ("worst_clause", pa.string())])


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon with the attack flag and calibration weights, keyed by name."""

    lexicon: Lexicon
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        id_col: str = "doc_id",
        text_col: str = "text",
        seed: int = DEFAULT_SEED,
    ) -> "ToxicityModel":
        """Fit on at most ``max_examples`` labelled documents, sampled by a hash of their id.

        ``labels`` has the id column and ``toxic`` (0 or 1). Null ids and labels are ignored, an id with conflicting
        labels is treated as toxic, and exact and near-duplicates count once. With no labels, the model falls back to
        the built-in grammar and prior weights.
        """
        examples = _sample_training_examples(
            docs, labels, max_examples, id_col, text_col, seed
        )
        lexicon = learn_lexicon(examples)
        return cls(lexicon, _fit_weights(examples, lexicon))

    def verdict(self, text: Column) -> Column:
        """Score a binary text column, returning a struct of ``toxicity`` and ``worst_clause``."""
        grammar = Grammar(self.lexicon.words, self.lexicon.stems, self.weights)
        weights = self.weights

        def score_batch(texts: list[bytes]) -> Iterator[tuple[float, str | None]]:
            for text in texts:
                attacks = list(grammar.attacks(normalize_text(text)))
                length_factor = np.exp(weights["length"] * _log_length(len(text)))
                evidence = length_factor * sum(attack.evidence for attack in attacks)
                worst_clause = (
                    max(attacks, key=lambda attack: attack.evidence).clause
                    if attacks
                    else None
                )
                yield sigmoid(
                    weights["bias"] + weights["slope"] * np.log1p(evidence)
                ), worst_clause

        return make_text_udf(score_batch, _SCORE_TYPE)(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``worst_clause``, the lower-cased clause of the highest-scoring attack or null.

    Null and empty texts get the same score as any text with no attacks. Rows are scored independently, without a
    shuffle, so ids and duplicate rows do not affect the result.
    """
    prediction = model.verdict(text_bytes(text_col))
    return with_derived_columns(
        docs,
        prediction,
        lambda result: {name: result[name] for name in _SCORE_TYPE.names},
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.verdict(text_bytes(text_col))["toxicity"] < threshold)


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    limit: int,
    id_col: str,
    text_col: str,
    seed: int,
) -> DataFrame:
    """Build the training sample. Only the labelled ids are sampled and broadcast, so the corpus is not shuffled."""
    texts = docs.select(column(id_col).alias("id"), text_bytes(text_col).alias("text"))
    labelled_ids = (
        labels.select(
            column(id_col).alias("id"), (F.col("toxic").cast("int") == 1).alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "id", "left_semi")
    )
    sampled_ids = bounded_sample(labelled_ids, "id", limit, seed)
    one_per_id = (
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    sample = repartition_for_parallelism(one_per_id, 1, "id")
    deduplicated = sample.groupBy(
        make_text_udf(_min_shingle_hashes, pa.int64())("text").alias("example")
    ).agg(F.min(F.struct("id", "toxic", "text")).alias("first"))
    return checkpoint_to_parquet(
        deduplicated.select("example", "first.toxic", "first.text"), "toxicity-examples"
    )


def _min_shingle_hashes(texts: list[bytes]) -> list[int]:
    """Return the MinHash of each text's word shingles. Near-duplicates usually get the same value."""
    shingles = split_words(texts, SPLIT_ON_WHITESPACE).tokens.shingles(5)
    return [
        hashes.min() if len(hashes) else 0
        for hashes in np.split(shingles.hashes.view(np.int64), shingles.offsets[1:-1])
    ]


def _log_length(num_bytes: np.ndarray | int) -> np.ndarray:
    return np.log1p(num_bytes / 1000)


def _fit_weights(examples: DataFrame, lexicon: Lexicon) -> dict[str, float]:
    """Match the examples once with zero arc weights, then fit on their evidence summed by flag combination."""
    grammar = Grammar(lexicon.words, lexicon.stems, dict.fromkeys(ATTACK_FLAGS, 0.0))

    def sum_evidence_by_flags(texts: list[bytes]) -> Iterator[np.ndarray]:
        for text in texts:
            sums = np.zeros(len(_FLAG_COMBINATIONS))
            for attack in grammar.attacks(normalize_text(text)):
                sums[
                    sum(1 << ATTACK_FLAGS.index(flag) for flag in attack.marks)
                ] += attack.evidence
            yield sums

    evidence = make_text_udf(sum_evidence_by_flags, pa.list_(pa.float64()))("text")
    table = examples.select(
        "example", "toxic", F.length("text").alias("size"), evidence.alias("evidence")
    ).toArrow()
    table = table.sort_by("example")
    evidence_matrix = to_matrix(
        table["evidence"].combine_chunks(), len(_FLAG_COMBINATIONS)
    )
    log_lengths = _log_length(table["size"].to_numpy())

    def compute_logits_and_jacobian(
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        *flag_weights, length_weight, bias, slope = weights
        weighted = evidence_matrix * np.exp(
            _FLAG_COMBINATIONS @ flag_weights + length_weight * log_lengths[:, None]
        )
        total = weighted.sum(axis=1)
        evidence_gradients = (slope / (1 + total))[:, None] * np.column_stack(
            [weighted @ _FLAG_COMBINATIONS, total * log_lengths]
        )
        return bias + slope * np.log1p(total), np.column_stack(
            [evidence_gradients, np.ones(len(total)), np.log1p(total)]
        )

    prior_mean, prior_scale = np.array(list(_WEIGHT_PRIORS.values())).T
    return dict(
        zip(
            _WEIGHT_PRIORS,
            fit_logistic(
                compute_logits_and_jacobian,
                table["toxic"].to_numpy().astype(float),
                prior_mean,
                prior_scale,
            ).tolist(),
        )
    )
