"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall generators (``pii_candidates``) produce overlapping candidates, gradient-boosted trees score each one by its
format and context, and calibrated thresholds select the spans to redact. The trees are trained with MLlib and then
evaluated in the same task that generates the candidates, so scanning a corpus requires no shuffle.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.hashing import DEFAULT_SEED, key_fraction
from latecast.llm.blocks import contains_pattern, make_text_udf
from latecast.llm.calibration import fit_logistic, sigmoid
from latecast.llm.documents import bounded_sample, checkpoint_to_parquet, text_bytes
from latecast.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    features,
    find_candidates,
)
from latecast.llm.spans import Span, decoded, with_redactions
from latecast.models.trees import LOG_ODDS_PER_MARGIN, extract_tree_nodes

MAX_EXAMPLES = 6_000

_CALIBRATION_FRACTION = 0.3
_CANDIDATE_BATCH_SIZE = 10_000
_CANDIDATE_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("features", pa.list_(pa.float64())),
    ]
)


@dataclass(frozen=True)
class Trees:
    """A boosted tree ensemble stored as flat arrays with one entry per node. Both children of a leaf point to itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, spark: SparkSession, ensemble: GBTClassificationModel) -> "Trees":
        table = (
            extract_tree_nodes(spark, ensemble)
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        indices = np.arange(table.num_rows)
        children = np.where(
            nodes["position"] < 0,
            indices,
            indices - nodes["node"] + [nodes["left"], nodes["right"]],
        )
        values = (
            LOG_ODDS_PER_MARGIN
            * np.array(ensemble.treeWeights)[nodes["tree"]]
            * nodes["prediction"]
        )
        roots = indices[nodes["node"] == 0]
        return cls(
            roots,
            nodes["position"],
            nodes["threshold"],
            children,
            values,
            ensemble.getMaxDepth(),
        )

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(feature_matrix, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes = self.children[goes_right.astype(int), nodes]
        return self.values[nodes].sum(axis=1)


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble, the intercept and slope that calibrate its log-odds, and a decision threshold per PII kind."""

    trees: Trees
    calibration: np.ndarray
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        num_trees: int = 20,
        recall_weight: float = 2.0,
        seed: int = DEFAULT_SEED,
    ) -> "PiiModel":
        """Fit on up to ``max_examples`` rows of ``text`` and ground-truth ``spans`` (kind, start, end).

        30% of the examples are held out from tree training. They are used to calibrate the probabilities (Platt
        scaling) and to pick the threshold with the best F-beta score for each kind, with ``recall_weight`` as beta.
        """
        sample = bounded_sample(
            examples.select("text", "spans"), "text", max_examples, seed
        )
        candidates = checkpoint_to_parquet(
            _build_labelled_candidates(sample, seed), "pii-candidates"
        )
        holdout = (
            candidates.filter("held_back")
            .toArrow()
            .sort_by([("example", "ascending"), ("number", "ascending")])
        )
        if not holdout.num_rows or candidates.filter("NOT held_back").isEmpty():
            raise ValueError("The examples hold too few candidates to fit on")

        train_df = candidates.filter("NOT held_back").select(
            "label", array_to_vector("features").alias("features")
        )
        classifier = GBTClassifier(
            maxIter=num_trees,
            maxDepth=6,
            stepSize=0.3,
            minInstancesPerNode=3,
            seed=seed,
        )
        ensemble = Trees.of(examples.sparkSession, classifier.fit(train_df))

        labels = holdout["label"].to_numpy()
        kinds = holdout["kind"].to_numpy()
        inputs = np.column_stack(
            [
                np.ones(len(labels)),
                ensemble.log_odds(np.array(holdout["features"].to_pylist())),
            ]
        )
        calibration = fit_logistic(
            lambda weights: (inputs @ weights, inputs),
            labels,
            prior=np.array([0.0, 1.0]),
        )
        scores = sigmoid(inputs @ calibration)
        thresholds = {
            kind: _find_best_threshold(
                scores[kinds == kind], labels[kinds == kind], recall_weight
            )
            for kind in PII_KINDS
        }
        return cls(ensemble, calibration, thresholds)

    def find(self, texts: list[bytes]) -> list[list[Span]]:
        """Return the spans to redact in each text, sorted by kind and then by start offset."""
        return [
            self._find_in(decoded(text)) if hit else []
            for text, hit in zip(texts, contains_pattern(texts, PREFILTER_PATTERN))
        ]

    def _find_in(self, text: str) -> list[Span]:
        candidates = iter(find_candidates(text))
        accepted = []
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            log_odds = self.trees.log_odds(
                np.array([features(text, span) for span in batch])
            )
            for span, score in zip(
                batch,
                sigmoid(self.calibration[0] + self.calibration[1] * log_odds).tolist(),
            ):
                if span.by_rule or score >= self.thresholds[span.kind]:
                    accepted.append(span._replace(score=score))

        covered, selected = np.zeros(len(text), bool), []
        for span in sorted(
            accepted,
            key=lambda span: (
                not span.by_rule,
                -span.score,
                span.start - span.end,
                span,
            ),
        ):
            if span.by_rule or not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                selected.append(span)
        return sorted(
            selected,
            key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
        )


def redact_personal_data(
    docs: DataFrame, model: PiiModel, text_col: str = "text"
) -> DataFrame:
    """Add the detected PII ``spans``, each with its probability as ``score``, and the ``redacted`` text.

    Valid values in a standard format are always redacted and flagged ``by_rule``. Other candidates are selected in
    descending score order if they meet their kind's threshold and are not already fully covered. A null or empty text
    has no spans, and a null text stays null. Rows are processed independently, so ids and duplicates have no effect.
    """
    return with_redactions(docs, model.find, text_col)


def _build_labelled_candidates(examples: DataFrame, seed: int) -> DataFrame:
    def extract_candidates(texts: list[bytes]) -> list[list[tuple]]:
        return [
            [(*span[:3], features(text, span)) for span in find_candidates(text)]
            for text in map(decoded, texts)
        ]

    is_positive = "exists(spans, s -> s.kind = found.kind AND s.start = found.start AND s.end = found.end)"
    return examples.select(
        "*",
        F.posexplode(
            make_text_udf(extract_candidates, pa.list_(_CANDIDATE_TYPE))(
                text_bytes("text")
            )
        ).alias("number", "found"),
    ).select(
        F.xxhash64("text").alias("example"),
        "number",
        "found.kind",
        "found.features",
        F.expr(f"IF({is_positive}, 1D, 0D) AS label"),
        (key_fraction(["text"], "calibration", seed) < _CALIBRATION_FRACTION).alias(
            "held_back"
        ),
    )


def _find_best_threshold(
    scores: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Grid search for the threshold with the best F-beta score. Ties use the median, so empty input gives 0.5."""
    grid = np.linspace(0.05, 0.95, 19)
    predictions = scores >= grid[:, None]
    f_scores = (predictions @ labels) / np.maximum(
        recall_weight**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    best_thresholds = grid[f_scores == f_scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])
