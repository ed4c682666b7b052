"""Listing id validation.

Listing ids arrive as text and include junk (empty, a repeated header,
signed or decimal numbers, padded or full-width digits).  Only text made
wholly of ASCII digits is a listing id; it is read as a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole string; `$` would also accept a trailing newline.
# [0-9] is ASCII-only in Java regular expressions, so full-width digits fail.
DIGITS_ONLY = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digit_id(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    c = _col(c)
    return c.isNotNull() & c.rlike(DIGITS_ONLY)


def digit_id(c: str | Column) -> Column:
    """The id as bigint when it is all digits, else NULL (also on overflow)."""
    c = _col(c)
    return F.when(is_digit_id(c), c.try_cast("bigint"))
