"""Shared building blocks for text operators: table reading, words, and the byte rules.

White space is always the six ASCII characters space, tab, newline, vertical
tab, form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = b" \t\n\x0b\x0c\r"
BLANK_CLASS = r"[ \t-\r]"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{BLANK_CLASS}+", -1), lambda w: w != "")


def words_in(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; ``bytes.split`` follows the same white-space rule."""
    return text.encode().split() if text else []


def encoded(text: str | None) -> bytes:
    return text.encode() if text else b""


_LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters in UTF-8 text, with A-Z in lower case."""
    return text.translate(_LETTERS_AND_DIGITS).split() if text else []
