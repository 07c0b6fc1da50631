"""Session helpers: a tuned local session for development and the shared output location."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

TABLE_ROOT_CONF = "spark.cohortlab.tableRoot"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "cohortlab",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs are tuned for.

    On a cluster, create the session with the cluster's own settings instead; the jobs only
    rely on adaptive execution being on and the session time zone being UTC.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_root(spark: SparkSession) -> str:
    """Folder that holds the tables and stream checkpoints the jobs write.

    Taken from ``spark.cohortlab.tableRoot`` when set, else a subfolder of the cluster's
    shared ``spark.checkpoint.dir``, else a subfolder of the session's warehouse
    (``spark.sql.warehouse.dir``). All three are shared locations on a cluster, so written
    tables survive the loss of an executor.
    """
    root = spark.conf.get(TABLE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/cohortlab_tables"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cohortlab_tables"


def source_key(path: str) -> str:
    """Short, stable folder name for an input location, so outputs of different inputs never mix."""
    tail = re.sub(r"[^A-Za-z0-9]+", "_", path.rstrip("/").split("/")[-1])[-24:]
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{tail}_{digest}"


def output_path(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """Location of one written table of a job over one input location."""
    return f"{table_root(spark)}/{job}/{source_key(data_dir)}/{table}"
