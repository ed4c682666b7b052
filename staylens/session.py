"""Session construction and shared storage locations.

Jobs that write intermediate or final tables put them under the session's
``spark.checkpoint.dir``: on a cluster that is a shared folder every executor
can reach.  Only when it is unset (a laptop or a test) do we create one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time, adaptive execution (runtime
# coalescing, skew-join splitting, broadcast only when the measured size is
# small), no web UI, and the streaming state store.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state lives in RocksDB (off the JVM heap, incremental
    # changelog checkpoints), so large window state does not stress the GC.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "staylens",
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder is also registered for ``DataFrame.checkpoint``.  Without the
    setting, a checkpoint folder the application registered earlier is used;
    failing that, local mode gets a private folder, while on a cluster it is
    an error, because a machine-local folder is not visible to other
    executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str = "", fresh: bool = False) -> str:
    """A folder for one job's tables under the checkpoint root.

    The path depends on the ``source`` data folder: a rerun on the same data
    overwrites its earlier output, and runs on other data keep theirs.
    ``fresh=True`` gives a new folder per call (for streaming checkpoints that
    must start empty).
    """
    path = f"{checkpoint_root(spark)}/staylens/{job}"
    if fresh:
        return f"{path}/{uuid.uuid4().hex}"
    return f"{path}/{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}" if source else path
