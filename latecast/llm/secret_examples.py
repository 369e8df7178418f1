"""Labelled training tokens for the secret scanner: random keys, and identifiers built from the corpus vocabulary."""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latecast.functions.hashing import DEFAULT_SEED
from latecast.llm.blocks import make_text_udf
from latecast.llm.documents import bounded_sample, text_bytes
from latecast.llm.words import SPLIT_ON_PUNCTUATION

SAMPLE_DOCUMENTS = 1_000

_BUILT_IN_SAMPLES = 300
_PAIRS_PER_TEXT = 60

# Alphabets for generated keys and tokens: lower- and uppercase hex, base32, base36, base62, base64 and URL-safe base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Common words from source code and technical English, so the model learns such identifiers even if the corpus has none.
_CODE_WORDS = """
abstract access account adapter address allocate application argument array async attribute authentication background
base batch binary block boolean buffer builder button cache callback channel check class client column command common
component configuration connection content context control convert count create current customer database debug default
delete description development directory document download element enable engine environment error event exception
execute export extension factory field file filter format frame function generate get global group handler header height
helper http identifier image implementation import index information initialize input instance interface internal item
java json key label language layout length library list listener load local lock logger manager maximum memory message
method minimum model module name network node notification number object offset open operation option output package
page parameter parser password path pointer policy position process product project property provider proxy public
python query queue read record reference register remove render repository request resource response result return
router runtime schema search security select server service session set settings size socket source stack standard state
static status storage stream string system table target task template test text thread timeout token transaction type
update user util validate value variable version view width window worker wrapper write
"""


def generate_labelled_tokens(
    docs: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    text_col: str = "text",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate training rows with a ``token`` and an ``is_secret`` label. All keys are synthetic.

    Non-secret tokens are built from the words of at most ``sample_size`` texts, sampled by hash, and from a built-in
    word list, so examples are generated even if ``docs`` is empty.
    """
    sample_df = bounded_sample(
        docs.select(text_bytes(text_col).alias("text")), "text", sample_size, seed
    )
    built_in_text = F.concat_ws(" ", "id", F.lit(_CODE_WORDS)).cast("binary")
    built_in_df = docs.sparkSession.range(_BUILT_IN_SAMPLES).select(built_in_text)

    def generate_examples(texts: list[bytes]) -> Iterator[list[tuple[str, bool]]]:
        for text in texts:
            rng = random.Random(b"%d:%b" % (seed, text))
            words = sorted(
                {
                    word.decode()
                    for word in text.translate(SPLIT_ON_PUNCTUATION).split()
                    if word.isalpha()
                }
            )
            pair_indices = range(min(_PAIRS_PER_TEXT, len(words)))
            yield [(_generate_identifier(words, rng), False) for _ in pair_indices] + [
                (_generate_key(rng), True) for _ in pair_indices
            ]

    return_type = pa.list_(
        pa.struct([("token", pa.string()), ("is_secret", pa.bool_())])
    )
    return sample_df.union(built_in_df).select(
        F.inline(make_text_udf(generate_examples, return_type)("text"))
    )


def _generate_key(rng: random.Random) -> str:
    return "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, 48)))


def _generate_identifier(words: list[str], rng: random.Random) -> str:
    """Generate a word or identifier in a common naming style, sometimes ending in a number, date or character run."""
    apply_case = rng.choice(
        [str.lower, str.lower, str.capitalize, str.capitalize, str.upper]
    )
    parts = [apply_case(word) for word in rng.choices(words, k=rng.randint(1, 5))]
    if rng.random() < 0.25:
        date = (
            f"{rng.randint(1990, 2035)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        )
        padding = rng.choice(
            string.ascii_letters + string.digits + "-_/+"
        ) * rng.randint(4, 24)
        numbers = [
            str(rng.randrange(10 ** rng.randint(1, max_digits)))
            for max_digits in (3, 20, 20)
        ]
        parts.append(rng.choice([*numbers, date, padding]))
    return rng.choice(["", "", "_", "-", "/"]).join(parts)
