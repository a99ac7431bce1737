"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.marketplaces import make_df

Rows = list[tuple[int | None, str | None]]

FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in", "is", "it"]
_SYLLABLES = [
    "ba",
    "ne",
    "ko",
    "ri",
    "tu",
    "mé",
    "sha",
    "lo",
    "vin",
    "dru",
    "ñe",
    "pax",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "key document row_key digest lines words kept carried node group size spans score label votes `a.b`".split()


def generate_prose(seed: int, num_words: int = 80) -> str:
    """Generate one line of synthetic sentences. Texts from different seeds share no long phrases."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        word = (
            rng.choice(FUNCTION_WORDS)
            if position % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return word + "." * (position % 12 == 11)

    return " ".join(map(generate_word, range(num_words)))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return null, empty, blank, very long and unusual texts, plus null IDs, duplicate rows and a duplicate ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "İSTANBUL ÉCOLE Straße \U0001f44d\U0001f44d a\u00a0b c\u2028d e\x00f g\x1fh i\x85j",
        "same " * 3_000,
        "x" * 20_000,
        generate_prose(-1, 30_000),
    ]
    duplicate_id_rows = [
        (None, generate_prose(-2_001)),
        (None, None),
        (950, generate_prose(-3_001)),
        (950, generate_prose(-3_001)),
    ]
    return [
        *enumerate(texts, 900),
        *duplicate_id_rows,
        (951, generate_prose(-4_001)),
        (951, generate_prose(-5_001)),
    ]


def corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    documents = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return documents.select(
        "*", *(F.lit("extra").alias(name.strip("`")) for name in CONFLICTING_COLUMNS)
    )
