"""A weighted finite-state grammar that detects verbal attacks and scores each word in the context of its clause.

Five small transducers each handle one rule: insults, threats, targeting, negation scope, and reported or quoted
speech. The first two emit attacks; the others add flags to those attacks. Each flag has a log-space weight that is
summed along the path. The five are composed into a single transducer that processes a clause with one transition per
token. As a result, "you are an idiot" scores higher than "idiot", while "you are not an idiot", "she said he is an
idiot" and "kill the process" score low or zero.
"""

import math
import re
from bisect import bisect, bisect_left
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import ahocorasick

from latecast.llm.toxicity_words import (
    INTENT_WORDS,
    NEGATIONS,
    REPORTING_VERBS,
    SPEAKER_PRONOUNS,
    TARGET_PRONOUNS,
    VIOLENT_VERBS,
)

ATTACK_FLAGS = ("threat", "stacked", "intended", "targeted", "negated", "reported")

# A learned stem matches any word that starts with it and has at most MAX_SUFFIX_CHARS additional characters.
MIN_STEM_CHARS = 4
MAX_SUFFIX_CHARS = 6

# Strength of a built-in word when there is no labelled data to adjust it.
DEFAULT_STRENGTH = 5.0

_SYMBOLS = (
    "word",
    "insult",
    "violence",
    "intent",
    "target",
    "negation",
    "speaker",
    "report",
    "quote",
    "pause",
)
_NEGATION_SCOPE = 4
_OBJECT_SCOPE = 2

_QUOTES = '"“”„«»'
_TOKEN = re.compile(rf"\w+(?:'\w\w?\b)?|[{_QUOTES},]")
_QUOTATION = re.compile(rf"[{_QUOTES}][^{_QUOTES}\n]*[{_QUOTES}]")
_CLAUSE_END = re.compile(r"[.!?;\n]+")
_CLOSED_CLASSES = {
    **dict.fromkeys(VIOLENT_VERBS, "violence"),
    **dict.fromkeys(INTENT_WORDS, "intent"),
    **dict.fromkeys(TARGET_PRONOUNS, "target"),
    **dict.fromkeys(NEGATIONS, "negation"),
    **dict.fromkeys(SPEAKER_PRONOUNS, "speaker"),
    **dict.fromkeys(REPORTING_VERBS, "report"),
    **dict.fromkeys(_QUOTES, "quote"),
    **dict.fromkeys([",", "but", "aber", "mais", "pero"], "pause"),
}

# A symbol is either a word class name or an attack, represented by its set of flags.
Symbol = str | frozenset[str]
Rule = Callable[[Hashable, Symbol], tuple[Hashable, Symbol]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer whose ``arc`` returns the next state, output symbol and weight."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``second`` and sums their weights."""

        def arc(state: tuple, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
            first_state, first_output, first_weight = self.arc(state[0], symbol)
            second_state, output, second_weight = second.arc(state[1], first_output)
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer((self.start, second.start), arc)

    def table(self) -> list[dict[str, tuple[int, Symbol, float]]]:
        """Build the transition table for all reachable states, with the start state at index 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            table.append({})
            for symbol in _SYMBOLS:
                next_state, output, weight = self.arc(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                table[-1][symbol] = state_ids[next_state], output, weight
        return table


def _add_flag(symbol: Symbol, flag: str, condition: bool) -> Symbol:
    return symbol | {flag} if condition and isinstance(symbol, frozenset) else symbol


def _insult_rule(after_insult: bool, symbol: Symbol) -> tuple[bool, Symbol]:
    """Emit an attack for each insult, flagged as stacked if it directly follows another insult."""
    if symbol != "insult":
        return False, symbol
    return True, _add_flag(frozenset(), "stacked", after_insult)


def _threat_rule(
    state: tuple[bool, bool, int], symbol: Symbol
) -> tuple[tuple[bool, bool, int], Symbol]:
    """Emit a threat when a target pronoun closely follows a violent verb, or directly precedes it after an intent."""
    has_intent, after_object, object_scope = state
    if (symbol == "violence" and after_object) or (symbol == "target" and object_scope):
        return (has_intent, False, 0), _add_flag(
            frozenset({"threat"}), "intended", has_intent
        )
    if symbol == "pause":
        return (False, False, 0), symbol
    object_scope = _OBJECT_SCOPE if symbol == "violence" else max(object_scope - 1, 0)
    return (
        has_intent or symbol == "intent",
        has_intent and symbol == "target",
        object_scope,
    ), symbol


def _target_rule(addressed: bool, symbol: Symbol) -> tuple[bool, Symbol]:
    """Flag attacks between a target pronoun and the next pause as targeted."""
    return symbol == "target" or (addressed and symbol != "pause"), _add_flag(
        symbol, "targeted", addressed
    )


def _negation_rule(scope: int, symbol: Symbol) -> tuple[int, Symbol]:
    """Flag attacks within ``_NEGATION_SCOPE`` tokens after a negation as negated. A pause ends the scope."""
    remaining_scope = (
        _NEGATION_SCOPE
        if symbol == "negation"
        else 0 if symbol == "pause" else max(scope - 1, 0)
    )
    return remaining_scope, _add_flag(symbol, "negated", scope > 0)


def _reported_speech_rule(
    state: tuple[bool, bool, bool], symbol: Symbol
) -> tuple[tuple[bool, bool, bool], Symbol]:
    """Flag attacks as reported when quoted or after a reporting verb whose subject is not the author.

    A closing quote ends the reported speech.
    """
    reported, quoted, after_speaker = state
    if symbol == "quote":
        return (False, not quoted, False), symbol
    starts_report = symbol == "report" and not after_speaker
    return (reported or starts_report, quoted, symbol == "speaker"), _add_flag(
        symbol, "reported", reported or quoted
    )


def _build_weighted_transducer(
    start_state: Hashable, rule: Rule, weights: Mapping[str, float]
) -> Transducer:
    """Build a transducer from a rule, weighting each arc by the summed weights of the flags it adds."""

    def arc(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        next_state, output = rule(state, symbol)
        old_flags, new_flags = (
            sym if isinstance(sym, frozenset) else frozenset()
            for sym in (symbol, output)
        )
        return (
            next_state,
            output,
            sum(
                weights[flag] for flag in ATTACK_FLAGS if flag in new_flags - old_flags
            ),
        )

    return Transducer(start_state, arc)


def build_attack_transducer(weights: Mapping[str, float]) -> Transducer:
    """Compose the five rule transducers using the given flag weights."""
    rules = [
        (False, _insult_rule),
        ((False, False, 0), _threat_rule),
        (False, _target_rule),
        (0, _negation_rule),
        ((False, False, False), _reported_speech_rule),
    ]
    return reduce(
        Transducer.compose,
        (_build_weighted_transducer(start, rule, weights) for start, rule in rules),
    )


def normalize_text(text: bytes) -> str:
    """Decode and lowercase the text, and replace curly apostrophes with ASCII ones."""
    return text.decode(errors="replace").lower().replace("’", "'")


def tokenize_text(text: str) -> list[str]:
    """Split normalized text into words, commas and quotation marks."""
    return _TOKEN.findall(text)


def candidate_stems(word: str) -> list[str]:
    """Return the stems that could match a word, longest first."""
    return [
        word[:end]
        for end in range(
            len(word), max(MIN_STEM_CHARS, len(word) - MAX_SUFFIX_CHARS) - 1, -1
        )
    ]


class Attack(NamedTuple):
    """A grammar match. ``marks`` holds its flags and ``evidence`` is the word strength times ``exp(path weight)``."""

    clause: str
    marks: frozenset[str]
    evidence: float


class Grammar:
    """Detects attacks with the composed transducer. ``words`` and ``stems`` map insult terms to their strengths."""

    def __init__(
        self,
        words: Mapping[str, float],
        stems: Mapping[str, float],
        weights: Mapping[str, float],
    ):
        self._words, self._stems = words, stems
        self._arcs = build_attack_transducer(weights).table()
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (*words, *stems, *VIOLENT_VERBS):
            self._triggers.add_word(term)
        self._triggers.make_automaton()

    def attacks(self, text: str) -> Iterator[Attack]:
        """Yield all attacks in normalized text. Clauses with no insult or violent verb cannot match and are skipped.

        A quotation may span several clauses. A quotation mark that is unpaired on its line, as in 5", is ignored.
        """
        trigger_ends = [end for end, _ in self._triggers.iter(text)]
        if not trigger_ends:
            return
        clause_bounds = [
            0,
            *(delimiter.end() for delimiter in _CLAUSE_END.finditer(text)),
            len(text),
        ]
        quote_offsets = [
            pos
            for quote in _QUOTATION.finditer(text)
            for pos in (quote.start(), quote.end() - 1)
        ]
        paired_quotes = set(quote_offsets)
        for clause_index in sorted(
            {bisect(clause_bounds, pos) for pos in trigger_ends}
        ):
            start, end = clause_bounds[clause_index - 1 : clause_index + 1]
            quote_prefix = [_QUOTES[0]] if bisect_left(quote_offsets, start) % 2 else []
            matches = _TOKEN.finditer(text, start, end)
            tokens = [
                match[0]
                for match in matches
                if match[0] not in _QUOTES or match.start() in paired_quotes
            ]
            yield from self._read(text[start:end].strip(), quote_prefix + tokens)

    def _read(self, clause: str, tokens: list[str]) -> Iterator[Attack]:
        state = 0
        for token in tokens:
            strength = self._insult_strength(token)
            state, output, weight = self._arcs[state][
                "insult" if strength else _CLOSED_CLASSES.get(token, "word")
            ]
            if isinstance(output, frozenset):
                yield Attack(
                    clause, output, (strength or DEFAULT_STRENGTH) * math.exp(weight)
                )

    def _insult_strength(self, token: str) -> float:
        if token in _CLOSED_CLASSES:
            return 0.0
        return self._words.get(token) or max(
            (self._stems.get(stem, 0.0) for stem in candidate_stems(token)), default=0.0
        )
