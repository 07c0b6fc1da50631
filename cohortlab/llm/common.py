"""Shared storage for intermediate tables, and blocks for groups too large for one task."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the cluster's shared ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table to the run's folder and read it back, so later jobs neither repeat its work nor
    depend on any executor's local files."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_tasks(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Deal each group's members into tasks of about ``size`` members so that every two meet in one.

    A group of up to ``size`` members is one task (0, 0). A larger one is hashed into blocks of half
    that size, and each two blocks (i, j), i < j, form a task. Adds ``block``, ``task_i`` and ``task_j``.
    """
    counts = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.when(F.col("_n") <= size, F.lit(1)).otherwise(F.ceil(F.col("_n") * 2 / size)).cast("int")
    other = F.explode(F.expr("CASE WHEN _blocks = 1 THEN array(0) ELSE filter(sequence(0, _blocks - 1), x -> x <> block) END"))
    return (members.join(counts, group)
            .withColumn("_blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
            .withColumn("_other", other)
            .withColumn("task_i", F.least("block", "_other"))
            .withColumn("task_j", F.greatest("block", "_other"))
            .drop("_n", "_blocks", "_other"))
