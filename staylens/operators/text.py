"""Word operators over a DataFrame's text column.

Thin DataFrame wrappers around the column expressions in
``staylens.functions.words``: split, normalize, strip, tokenize, drop stop
words, count words per key, count tokens, and the ML feature pipeline.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.words import (
    DELETED_PUNCTUATION,
    STOP_WORDS,
    case_kept_pieces,
    normalized_pieces,
    raw_tokens,
)


def split_words(df: DataFrame, col: str = "comments", out: str = "word") -> DataFrame:
    """One row per single-space token (case, punctuation and empty tokens kept)."""
    return df.withColumn(out, F.explode(raw_tokens(col)))


def normalize_words(df: DataFrame, col: str = "comments", out: str = "word") -> DataFrame:
    """One row per lower-cased, quote-free, non-empty white-space piece."""
    return df.withColumn(out, F.explode(normalized_pieces(col))).where(F.col(out) != F.lit(""))


def strip_punctuation(df: DataFrame, col: str = "comments", chars: str = DELETED_PUNCTUATION) -> DataFrame:
    """Delete every character of ``chars`` from ``col``."""
    return df.withColumn(col, F.translate(F.col(col), chars, ""))


def tokenize_words(df: DataFrame, col: str = "comments", out: str = "token") -> DataFrame:
    """One row per case-kept token (punctuation padded, clitics split off)."""
    return df.withColumn(out, F.explode(case_kept_pieces(col))).where(F.col(out) != F.lit(""))


def remove_stop_words(df: DataFrame, col: str = "word", words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Drop rows whose ``col`` equals a stop word exactly (repeats of other words stay)."""
    return df.where(~F.col(col).isin(list(words)))


def word_counts_by_key(tokens: DataFrame, key: str = "listing_id", col: str = "word") -> DataFrame:
    """Occurrences of each word per key (partial aggregation on the map side)."""
    return tokens.groupBy(key, col).agg(F.count(F.lit(1)).alias("n"))


def token_count(df: DataFrame, col: str = "comments", out: str = "tokens") -> DataFrame:
    """Number of single-space tokens of ``col`` (NULL text gives NULL)."""
    return df.withColumn(out, F.size(raw_tokens(col)).cast("int")).withColumn(
        out, F.when(F.col(col).isNotNull(), F.col(out)))


def ml_filter_tokens(df: DataFrame, col: str = "comments", out: str = "words") -> DataFrame:
    """Spark ML ``Tokenizer`` then ``StopWordsRemover`` (full default English
    list); NULL text is dropped first because the tokenizer rejects it."""
    from pyspark.ml.feature import StopWordsRemover, Tokenizer

    texts = df.where(F.col(col).isNotNull())
    tokens = Tokenizer(inputCol=col, outputCol="_tokens").transform(texts)
    return StopWordsRemover(inputCol="_tokens", outputCol=out, locale="en").transform(tokens).drop("_tokens")
