"""Learn a weighted insult lexicon from labelled documents.

A term's strength is the log ratio of its frequency in toxic documents to its frequency in clean ones. Labels can
therefore reweight or remove built-in insults, and add stems for languages and slang that the built-in list lacks.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.llm.blocks import make_text_udf
from latecast.llm.toxicity_grammar import (
    DEFAULT_STRENGTH,
    normalize_text,
    candidate_stems,
    tokenize_text,
)
from latecast.llm.toxicity_words import INSULTS

MAX_CANDIDATE_STEMS = 2_000

# Cap the per-document term count so that repeats add weight but no single document dominates a term's strength.
_MAX_TERM_COUNT = 3
_MIN_STRENGTH = math.log(6)

# To rule out noise, a stem's gain must reach both an absolute minimum and a minimum per toxic example.
_MIN_GAIN = 20.0
_MIN_GAIN_PER_EXAMPLE = 0.03

# A toxic document's weight is multiplied by this factor each time a selected term covers it.
_COVERED_DISCOUNT = 0.25


@dataclass(frozen=True)
class Lexicon:
    """Insult strengths for built-in whole words and learned stems."""

    words: dict[str, float]
    stems: dict[str, float]


def learn_lexicon(examples_df: DataFrame) -> Lexicon:
    """Learn a lexicon from a materialized, bounded sample of unique ``example``, binary ``text`` and boolean ``toxic``.

    Stems are selected greedily by their coverage of toxic documents not yet covered, which excludes harmless words
    that only co-occur with insults. If either class has no examples, the built-in words are returned unchanged.
    """
    num_toxic, num_clean = examples_df.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not num_toxic or not num_clean:
        return Lexicon(dict.fromkeys(INSULTS, DEFAULT_STRENGTH), {})

    is_builtin = F.col("stem").isin(INSULTS)
    # Additive smoothing, with pseudocounts chosen so that an unseen built-in word keeps its default strength.
    clean_prior = F.when(
        is_builtin, 0.5 * num_clean / num_toxic / math.exp(DEFAULT_STRENGTH)
    ).otherwise(1.0)
    strength = F.log(
        (F.col("toxic_uses") + 0.5)
        / num_toxic
        * num_clean
        / (F.col("clean_uses") + clean_prior)
    )
    candidates_df = (
        _count_stem_occurrences(examples_df)
        .groupBy("stem")
        .agg(
            F.count_if("toxic").alias("toxic_examples"),
            F.expr("sum(IF(toxic, uses, 0)) AS toxic_uses"),
            F.expr("sum(IF(toxic, 0, uses)) AS clean_uses"),
        )
        .withColumn("strength", strength)
        .filter(
            is_builtin
            | ((F.col("toxic_examples") > 1) & (F.col("strength") >= _MIN_STRENGTH))
        )
        .orderBy(
            is_builtin.desc(), (F.col("toxic_uses") * F.col("strength")).desc(), "stem"
        )
        .limit(len(INSULTS) + MAX_CANDIDATE_STEMS)
    )
    strengths = {
        row.stem: row.strength
        for row in candidates_df.select("stem", "strength").collect()
    }
    words = {
        word: value
        for word in INSULTS
        if (value := strengths.get(word, DEFAULT_STRENGTH)) >= _MIN_STRENGTH
    }

    # Sort longest first so that ties in gain resolve to the longest stem.
    terms = sorted(
        (term for term, value in strengths.items() if value >= _MIN_STRENGTH),
        key=lambda t: (-len(t), t),
    )
    occurrences = _count_stem_occurrences(
        examples_df.filter("toxic"), frozenset(terms)
    ).toArrow()
    selected = _select_stems_greedily(
        terms, strengths, occurrences, max(_MIN_GAIN, _MIN_GAIN_PER_EXAMPLE * num_toxic)
    )
    return Lexicon(words, {stem: strengths[stem] for stem in selected})


def _count_stem_occurrences(
    examples_df: DataFrame, allowlist: frozenset[str] | None = None
) -> DataFrame:
    """Return the capped count of each stem per example, optionally restricted to the stems in ``allowlist``."""

    def count_stems(texts: list[bytes]) -> Iterator[list[tuple[str, int]]]:
        for text in texts:
            counts = Counter(
                stem
                for word in tokenize_text(normalize_text(text))
                for stem in candidate_stems(word)
            )
            yield [
                (stem, min(n, _MAX_TERM_COUNT))
                for stem, n in counts.items()
                if allowlist is None or stem in allowlist
            ]

    return_type = pa.list_(pa.struct([("stem", pa.string()), ("uses", pa.int32())]))
    return examples_df.select(
        "example", "toxic", F.inline(make_text_udf(count_stems, return_type)("text"))
    )


def _select_stems_greedily(
    terms: list[str],
    strengths: dict[str, float],
    occurrences: pa.Table,
    min_gain: float,
) -> Iterator[str]:
    term_to_index = {term: index for index, term in enumerate(terms)}
    term_indices = np.array(
        [term_to_index[term] for term in occurrences["stem"].to_pylist()], np.int64
    )
    example_ids, example_indices = np.unique(
        occurrences["example"].to_numpy(), return_inverse=True
    )
    counts = occurrences["uses"].to_numpy()
    example_weights = np.ones(len(example_ids))
    candidate_strengths = np.array([strengths[term] for term in terms])

    def select_term(index: int) -> None:
        """Discount the term's examples and exclude it with its prefixes and extensions, which match the same words."""
        example_weights[example_indices[term_indices == index]] *= _COVERED_DISCOUNT
        candidate_strengths[
            [
                term.startswith(terms[index]) or terms[index].startswith(term)
                for term in terms
            ]
        ] = 0

    for word in term_to_index.keys() & set(INSULTS):
        select_term(term_to_index[word])
    while True:
        gains = candidate_strengths * np.bincount(
            term_indices, counts * example_weights[example_indices], len(terms)
        )
        if gains.max(initial=0) < min_gain:
            return
        select_term(best_index := gains.argmax())
        yield terms[best_index]
