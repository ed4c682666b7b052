"""Date keys.

Dates are stored as ``yyyy-MM-dd`` text.  A value counts as a date only when
it has exactly that shape and names a real calendar day; anything else
(``2018-02-30``, ``2016/07/04``, empty, NULL) yields NULL and so stays out of
month and year groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def real_date(c: str | Column) -> Column:
    """The text as a DATE when it is a real ``yyyy-MM-dd`` day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def month_key(c: str | Column) -> Column:
    """``yyyy-MM`` of a real ``yyyy-MM-dd`` day, else NULL."""
    c = _col(c)
    return F.when(real_date(c).isNotNull(), F.substring(c, 1, 7))


def year_of(c: str | Column) -> Column:
    """Year (bigint) of a real ``yyyy-MM-dd`` day, else NULL."""
    return F.year(real_date(c)).cast("bigint")


def month_no(c: str | Column) -> Column:
    """Month number 1-12 of a real ``yyyy-MM-dd`` day, else NULL."""
    return F.month(real_date(c)).cast("int")
