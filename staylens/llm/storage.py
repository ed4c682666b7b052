"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from staylens.session import checkpoint_root


def stored(table: DataFrame) -> DataFrame:
    """The same rows, written once as compressed Parquet and read back.

    Like a checkpoint this cuts the lineage, so a lost executor costs no
    recomputation, but it takes a fraction of the space.
    """
    path = f"{checkpoint_root(table.sparkSession)}/stored/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
