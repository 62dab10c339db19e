"""Session helpers: the settings the jobs assume, and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "feedpulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and skew handling on.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle per partition); AQE coalesces small ones.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, stream checkpoints and lineage cuts live below it. In local
    mode without a setting, a fresh folder under the system temp dir is made
    and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="feedpulse-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table: ``<dir>/<name>.parquet`` if present, else ``<dir>/<name>``."""
    p = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(p):
        return p
    return os.path.join(tables_dir, name)


def materialized(df, name: str = "stage"):
    """Write ``df`` once as a Parquet table in a new folder below the shared
    checkpoint root and continue from the written table. Used where several
    branches of a plan read the same expensive intermediate, such as parsed
    JSON bodies, which would otherwise be recomputed per branch; it also cuts
    the lineage, so a lost executor does not send the job back to the raw
    input."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
