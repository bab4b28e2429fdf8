"""Helpers for building small test corpora. All texts, including the toxic and malformed ones, are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillguard.operators.frames import from_records

SCHEMA = "doc_id long, text string, lang string, source string"
TOXIC_WORDS = ("grubnak", "snorfle", "blatterwit", "mudgeon", "skrell", "vomple")


def generate_vocabulary(letters: str, size: int = 300) -> list[str]:
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size)]


WORDS_BY_LANG = {
    "north": generate_vocabulary("aeiklnstv"),
    "south": generate_vocabulary("ouäbdgmrz"),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    words = rng.choices(WORDS_BY_LANG[lang], k=n_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


LONG_TEXT = generate_text(random.Random(0), 60_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "Äpfel İ ß Σ",
    "äpfel İ ß Σ",
    "no break here\x1c\x85",
    "nul\x00inside 😀 漢字",
    "x" * 70_000,
    LONG_TEXT,
    LONG_TEXT + " tail",
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples. Omitted trailing columns are null."""
    return from_records(
        spark,
        [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows],
        SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return a row for each edge-case text, plus a duplicate row and a row with a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (None, "nobody wrote this"),
    ]


def add_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal string columns, each with its own name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in column_names))


def lowered(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
