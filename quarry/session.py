"""Session construction and the shared scratch folder.

Jobs that must cut lineage, keep streaming progress or stage a table version
write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
The folder is read from the session; a private one is only created for local
sessions that have none, such as unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  partition_bytes: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for the report and model jobs.

    AQE is on so shuffle partitions coalesce and skewed join partitions are
    split at run time; the session time zone is UTC so text timestamps parse
    the same on every executor; the web UI is off for batch runs.

    ``shuffle_partitions`` is the initial shuffle width (AQE coalesces it
    down); on a large cluster set it high, e.g. input bytes / 256 MB.
    ``partition_bytes`` sets both the scan split size and AQE's target
    shuffle partition size, so every task's share fits executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Large streaming state (exact de-duplication) lives on local disk
        # in RocksDB instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if partition_bytes is not None:
        conf["spark.sql.files.maxPartitionBytes"] = str(partition_bytes)
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(partition_bytes)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (Spark
    appends a per-application sub folder). Only a local session without one
    gets a private temporary folder; a cluster session without one is an
    error, because executor-local folders do not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, object store) before running these jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, with its lineage cut.

    Used where one computed input feeds several outputs or iterations: the
    rows are written once to reliable storage (never executor memory or a
    local checkpoint), so a lost executor's part is re-read, not recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str = "step"):
    """``df`` written as Parquet in the shared folder and read back.

    Cuts lineage like ``checkpointed``, in a compressed columnar form: later
    readers take only the columns they need, and a lost executor costs a
    re-read instead of a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df) -> None:
    """Delete the files behind a DataFrame that ``stored`` returned in this run.

    Spark keeps the shuffle files of finished steps until the driver collects
    the plans behind them, so that is asked for as well.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    for folder in {f.rpartition("/")[0] for f in df.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        if f"{root.split(':', 1)[-1].lstrip('/')}/quarry/" in folder:
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    spark._jvm.System.gc()


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
