"""Session helpers: where lineage cuts and run outputs go, and the settings the jobs expect.

Jobs cut lineage with reliable checkpoints. The checkpoint folder is read from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); only a local-mode session without one
gets a private temporary folder, because a machine-local folder is useless on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "recordweave.output.dir"

# Settings every job relies on; applied when a session is built by this package.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce small shuffles by size instead of keeping many tiny tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streams remember every submission they saw; this keeps them on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "recordweave", **conf: str) -> SparkSession:
    """Create a session with the settings the jobs assume (UTC, AQE with skew-join splitting)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordweave-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which run snapshots and exports are written.

    Taken from the session setting ``recordweave.output.dir``; otherwise a ``runs`` folder inside the configured
    checkpoint folder, which all executors and later sessions share.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    # Spark keeps each session's checkpoints in a subfolder of the configured folder.
    return join_path(checkpoint_dir(spark).rstrip("/").rpartition("/")[0], "runs")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from the table.

    Later stages, and retries after a lost executor, start from the written table instead of
    recomputing the plan. Unlike ``DataFrame.checkpoint``, which computes an unpersisted plan twice
    (once for the action, once to save it), this runs the plan once.
    """
    return cut_lineage_at(df)[0]


def cut_lineage_at(df: DataFrame) -> tuple[DataFrame, str]:
    """``cut_lineage`` that also returns the folder written, so the caller can drop it when done."""
    spark = df.sparkSession
    path = join_path(checkpoint_dir(spark), "recordweave", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), path


def drop_written(spark: SparkSession, path: str) -> None:
    """Delete a table this process wrote with ``cut_lineage_at`` and no longer reads."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def join_path(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
