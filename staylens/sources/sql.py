"""SQL over temporary views, and a generic sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def emit(df: DataFrame, sink: str = "console", path: str | None = None, checkpoint: str | None = None,
         rows: int = 20, mode: str = "append", trigger: dict | None = None):
    """Print or store a result.

    Batch: ``console`` shows ``rows`` rows; ``parquet``/``csv`` write to
    ``path``.  Streaming: starts a query on the console, memory or a file
    sink (with ``checkpoint``) and returns it.
    """
    if df.isStreaming:
        writer = df.writeStream.outputMode(mode).trigger(**(trigger or {"availableNow": True}))
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        if sink == "memory":
            return writer.format("memory").queryName(path or "results").start()
        if sink == "console":
            return writer.format("console").option("truncate", "false").start()
        return writer.format(sink).option("path", path).start()
    if sink == "console":
        df.show(rows, truncate=False)
        return None
    df.write.mode("overwrite").format(sink).save(path)
    return None
