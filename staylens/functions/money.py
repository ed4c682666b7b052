"""Money text such as ``$1,250.00`` to decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
MONEY_COLUMNS = ("price", "weekly_price", "monthly_price", "security_deposit", "extra_people")

# What is left after deleting '$' and ',' must be a plain decimal number.
PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def money_to_decimal(c: str | Column) -> Column:
    """Delete every ``$`` and ``,`` and read the rest as ``decimal(12,2)``.

    Text that is then not a plain number (``n/a``, empty) and NULL give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    bare = F.translate(c, "$,", "")
    return F.when(bare.rlike(PLAIN_NUMBER), bare.try_cast(MONEY_TYPE))
