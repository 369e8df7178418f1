"""Synthetic annotated sentences for training the PII model when no real annotations are available.

The sentences contain PII in many formats, plus hard negatives such as dates, amounts, versions and order numbers.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from latecast.functions.hashing import DEFAULT_SEED
from latecast.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    PII_KINDS,
    passes_luhn,
)

# Pipe-delimited templates. Placeholders: # is any digit, % a digit from 2 to 9, & a number up to 255, * a hex digit and
# ~ a word. Unambiguous templates are PII in any context; context-dependent ones only after a context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": "~.~@~.com | ~##@~.~.org | ~é~@~.fr | ~ [at] ~ [dot] net | ~.~(at)~.de | ~ at ~ dot com | ~ @ ~.org",
    "ip": "&.&.&.& | &[.]&[.]&[.]& | &.&.&[.]& | 2001:db8:****:***::** | 2a0*:****:****:***:****:****:**:****",
    "card": "4############### | 5### #### #### #### | 4###-####-####-#### | 5###.####.####.#### | 37## ###### #####",
    "phone": """+1 (%##) %##-#### | +4# ### ####### | (%##) %##-#### | %##-%##-#### | %##.%##.#### | 1-%##-%##-####
        | 0% ## ## ## ## | 0%.##.##.##.## | +3# % ## ## ## ## | +%##########""",
}
_CONTEXT_DEPENDENT_TEMPLATES = {
    "card": "4############### | 5### #### #### #### | 4###-####-####-####",
    "phone": "%##-#### | %######### | 0%## ###### | 0%#/####### | %## ### ### | 0%# #### #### | %## %## ####",
}
_HARD_NEGATIVE_TEMPLATES = """
    20##-0#-1# | 2#.0#.19## | 1#/2#/20## | 20##-1#-0# 1#:3#:0# | 1#:2#:3# | 19##-20## | %,###,###.## | % ### ###
    | #.######### | ######.## | 978-#-####-####-# | 978########## | 1######### | 1############ | #######
    | ## ## ## ## ## ## ## ## | # # # # # # # # # # | 20## 20## 20## 20## 20## | & & & & & | #.#.####.###
    | #.#.#.#.#.#.## | %##.9##.&.& | **:**:**:**:**:** | ~@#.#.# | ~ at ~.com | ~ @~.~ | ~##########~ | ~::***
    | 4############### | %######### | %##-#### | %## ### ### | ****************************************
"""


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, each determined only by its row id and seed."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )
    row_type = pa.struct([("text", pa.string()), ("spans", pa.list_(span_type))])

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_example(random.Random(f"{seed}:{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(examples, row_type))

    return spark.range(count).mapInArrow(generate_batches, from_arrow_type(row_type))


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, keyword, value = _generate_mention(rng)
        text += _fill_template("~ " * rng.randint(1, 8), rng) + " "
        if keyword:
            text += keyword + rng.choice([" ", ": ", " is ", " number ", " me on "])
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", ", ", ". ", "\n"])
    return text, spans


def _generate_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, keyword, value)``. The kind is None for hard negatives, and the keyword may be empty."""
    if rng.random() < 0.45:
        return (
            None,
            rng.choice(["", rng.choice(NEGATIVE_KEYWORDS)]),
            _fill_template(_HARD_NEGATIVE_TEMPLATES, rng),
        )
    kind = rng.choice(PII_KINDS)
    keyword = rng.choice(CONTEXT_KEYWORDS[kind])
    if kind in _CONTEXT_DEPENDENT_TEMPLATES and rng.random() < 0.35:
        return kind, keyword, _fill_template(_CONTEXT_DEPENDENT_TEMPLATES[kind], rng)
    value = _fill_template(_UNAMBIGUOUS_TEMPLATES[kind], rng)
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        value = next(
            number for number in candidates if passes_luhn(re.sub(r"\D", "", number))
        )
    return kind, rng.choice(["", keyword]), value


def _fill_template(templates: str, rng: random.Random) -> str:
    """Pick a random template and fill in its placeholders."""
    template = rng.choice(templates.split("|")).strip()
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[2:]),
        "&": lambda: str(rng.randint(0, 255)),
        "*": lambda: rng.choice(string.hexdigits[:16]),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
