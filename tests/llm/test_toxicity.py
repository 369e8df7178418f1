"""Tests for the toxicity grammar on single clauses and for supervised training. The abusive sentences are synthetic."""

import random

import pytest

from latecast.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from latecast.llm.toxicity_grammar import ATTACK_FLAGS, Grammar, build_attack_transducer
from tests.llm.support import collect_sorted_by_id, create_corpus, generate_text
from tests.support import frame


@pytest.mark.parametrize(
    ("text", "attacks"),
    [
        ("what an idiot", [set()]),
        ("you stupid idiot", [{"targeted"}, {"targeted", "stacked"}]),
        ("you're not an idiot", [{"targeted", "negated"}]),
        ("not now, idiot", [set()]),
        ("it is not. idiot", [set()]),
        ("ann said bob is a moron", [{"reported"}]),
        ('the word "moron" is rude', [{"reported"}]),
        ('ann wrote "go away. what an idiot. bye"', [{"reported"}]),
        ('ann wrote "go away." what an idiot', [set()]),
        ("„geh weg. so ein trottel!“ du depp", [{"reported"}, {"targeted"}]),
        ('it is 5" long you idiot\nand 2" wide', [{"targeted"}]),
        ("i said you are an idiot", [{"targeted"}]),
        ("i know ann said bob is an idiot", [{"reported"}]),
        ("i will kill you", [{"threat", "intended"}]),
        ("i won't hurt you", [{"threat", "negated"}]),
        ("ich werde dich töten", [{"threat", "intended", "targeted"}]),
        ("you should kill the process", []),
        ("an idiotype is a part of an antibody", []),
    ],
)
def test_attacks_are_flagged_by_context(grammar, text, attacks):
    parser = Grammar(grammar.lexicon.words, {}, grammar.weights)
    assert [attack.marks for attack in parser.attacks(text)] == attacks


def test_transducer_composition_sums_flag_weights():
    weights = {flag: 2.0**power for power, flag in enumerate(ATTACK_FLAGS)}
    for arcs in build_attack_transducer(weights).table():
        for _, output, weight in arcs.values():
            assert weight == (
                sum(weights[flag] for flag in output)
                if isinstance(output, frozenset)
                else 0
            )


def test_untrained_model_drops_attacks_and_keeps_mentions(spark, grammar):
    toxic = ["Nice day. You are an IDIOT!", "I will hurt you"]
    clean = [
        "You are not an idiot",
        "Ann said Bob is an idiot",
        "Kill the process",
        "",
        None,
    ]
    docs = create_corpus(spark, toxic + clean)
    rows = collect_sorted_by_id(score_toxicity(docs, grammar))
    assert [row.toxicity >= DEFAULT_THRESHOLD for row in rows] == [True] * 2 + [
        False
    ] * 5
    assert rows[0].worst_clause == "you are an idiot!"
    assert {(row.toxicity, row.worst_clause) for row in rows[4:]} == {
        (rows[4].toxicity, None)
    }
    assert [
        row.text for row in collect_sorted_by_id(drop_toxic(docs, grammar))
    ] == clean


def test_fit_learns_new_insults_and_prunes_harmless_words(spark):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 40) + " take out the trash." * (doc_id % 2)
        for doc_id in range(600)
    ]
    for doc_id in range(0, 600, 5):
        texts[doc_id] += "".join(
            f" zorbl{generate_text(rng, 1, 100)} {generate_text(rng, 3)}"
            for _ in range(2)
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (9999, 1),
    ]
    docs = create_corpus(spark, texts)
    labels = frame(spark, "doc_id bigint, toxic int", labels)
    model = ToxicityModel.fit(docs, labels, max_examples=300)
    assert list(model.lexicon.stems) == ["zorbl"] and "trash" not in model.lexicon.words
    assert [
        row.toxicity >= DEFAULT_THRESHOLD
        for row in collect_sorted_by_id(score_toxicity(docs, model))
    ] == [n % 5 == 0 for n in range(600)]
    assert ToxicityModel.fit(docs.repartition(5), labels, max_examples=300) == model
