"""Code-to-label decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Room type codes 1, 2, 3 and their labels, in code order.
ROOM_TYPE_LABELS = ("Entire home", "Private room", "Shared room")


def decode_room_type(code: str | Column) -> Column:
    """Label of a room type code 1-3; any other code (or NULL) gives NULL."""
    code = F.col(code) if isinstance(code, str) else code
    labels = F.array(*[F.lit(x) for x in ROOM_TYPE_LABELS])
    return F.when(code.between(1, len(ROOM_TYPE_LABELS)), F.get(labels, code - 1))
