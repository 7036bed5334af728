"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "panewise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time, adaptive execution and Arrow enabled.

    Times are handled as epoch milliseconds throughout, but labels and
    day partitions are rendered in UTC, so the session zone is pinned.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if master and master.startswith("local"):
        # Local mode runs every task inside the driver JVM.
        conf["spark.driver.memory"] = os.environ.get("PANEWISE_DRIVER_MEMORY", "16g")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system), or
    the checkpoint folder already set on the context.  Only in local mode,
    when neither is set, a fresh local folder is made and registered.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panewise-ckpt-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{os.urandom(8).hex()}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it
    back, cutting the lineage of an intermediate result that several
    branches of a job reuse.  A lost executor then recomputes from the
    written files, not from the raw log."""
    spark = df.sparkSession
    path = fresh_dir(spark, name) + "/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    return made.getFileSystem(spark._jsc.hadoopConfiguration()).exists(made)


def write_once(df: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> str:
    """Have ``write`` put ``df`` into the folder ``path``, unless that was
    finished before; return where it lies.

    What an aborted write left is neither taken for finished nor touched: the
    next free name is used then, ``path-2`` and so on."""
    spark, place, tries = df.sparkSession, path, 1
    while _exists(spark, place):
        if _exists(spark, f"{place}/_SUCCESS"):
            return place
        tries += 1
        place = f"{path}-{tries}"
    write(df, place)
    return place


def save_table(df: DataFrame, folder: str | None, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as the table ``name`` of ``folder`` (without one, of a new
    folder under the checkpoint root) and read it back.  A finished table stays
    as it is, so a job can be run again; new input takes a new folder."""
    path = write_once(df, f"{folder or fresh_dir(df.sparkSession, name)}/{name}", lambda d, to: d.write.partitionBy(*partition_by).parquet(to))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """All folders in ``folder`` that were written to the end."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().toString() for f in found or [])
