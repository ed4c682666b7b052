"""Tokenizers and stop words for review comments.

Three tokenizations are used, each matching one family of reports:

* ``raw_tokens``: split at every single space only; case, punctuation, tabs
  and newlines stay inside tokens, and empty tokens are kept.  This is the
  shell session's word count.
* ``normalized_words``: split at white space, remove double quotes,
  lower-case, drop empty pieces.  Other punctuation stays (``view,`` and
  ``view`` differ).  This is the per-listing top-words job.
* ``tokenize_case_kept``: a rule-based word tokenizer that keeps case,
  deletes some punctuation, pads the rest and splits off clitics.  This is
  the wide five-column word report.

All are built from Spark's ``split``, ``regexp_replace``, ``translate`` and
higher-order ``filter``, so they run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classic 127-word English stop list (all lower case), in its usual order.
STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now",
)

# The case-kept tokenizer's stop list: the 127 words plus three extra tokens.
TOKENIZER_STOP_WORDS = STOP_WORDS + ("I", "The", "'s")

# White space as the word splitters understand it: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITE_SPACE = "[ \\t\\n\\r\\f\\u000B]"
NOT_WHITE_SPACE = "[^ \\t\\n\\r\\f\\u000B]"

# Tokenizer punctuation rules.
DELETED_PUNCTUATION = "?$.!,|;"
PADDED_PUNCTUATION = r'([:@#%&()\[\]{}<>"])'
CLITICS = r"(n't|'s|'m|'d|'ll|'re|'ve)(" + WHITE_SPACE + r"|\z)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(c: str | Column) -> Column:
    """Split at single spaces, keeping empty tokens (NULL stays NULL)."""
    return F.split(_col(c), " ", -1)


def normalized_pieces(c: str | Column) -> Column:
    """Lower-cased, quote-free white-space pieces, empty pieces included.

    Callers that explode the array drop the empty pieces with a plain
    filter afterwards, which stays inside generated code."""
    return F.split(F.lower(F.replace(_col(c), F.lit('"'), F.lit(""))), WHITE_SPACE, -1)


def normalized_words(c: str | Column) -> Column:
    """Array of lower-cased, quote-free, non-empty white-space pieces."""
    return F.filter(normalized_pieces(c), lambda w: w != F.lit(""))


def case_kept_pieces(c: str | Column) -> Column:
    """Case-kept pieces after deleting, padding and clitic splitting, empty
    pieces included."""
    text = F.translate(_col(c), DELETED_PUNCTUATION, "")
    text = F.regexp_replace(text, PADDED_PUNCTUATION, " $1 ")
    text = F.regexp_replace(text, CLITICS, " $1$2")
    return F.split(text, WHITE_SPACE, -1)


def tokenize_case_kept(c: str | Column) -> Column:
    """Case-kept tokens after deleting, padding and clitic splitting."""
    return F.filter(case_kept_pieces(c), lambda w: w != F.lit(""))


def token_run_count(c: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(_col(c), F.lit(NOT_WHITE_SPACE + "+"), F.lit(0))).cast("int")


def without_stop_words(words: Column, stop_words=STOP_WORDS) -> Column:
    """Drop exact stop-word matches from an array, keeping repeats."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(words, lambda w: ~F.array_contains(stop, w))
