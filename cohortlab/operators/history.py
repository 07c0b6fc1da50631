"""Histories of slowly changing records, built from daily snapshots and kept up to date a day at a time.

A history lies in one folder. ``open`` holds the last period of every record as of each day added, ``closed`` the
periods that each day ended. A new day reads and writes one row per record, however long the history is, and earlier
days' files are never changed, so a run that stops part-way leaves the history of the day before readable.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PERIOD = ("version", "valid_from", "valid_to", "snapshots")


def merge_periods(rows: DataFrame, key: str) -> DataFrame:
    """Join neighbouring periods of equal state, NULLs being equal.

    ``rows`` has ``key``, version (0 for a row of a snapshot), valid_from, snapshots, and the state in all other
    columns. A record's rows are taken by valid_from, those of one day by their state. Returns ``key``, the PERIOD
    columns and the state; valid_to is the start of the record's next period, NULL for its last.
    """
    state = [c for c in rows.columns if c != key and c not in PERIOD]
    by_time = Window.partitionBy(key).orderBy("valid_from", *state)
    whole = F.struct(*state)
    changed = rows.select("*", (~F.lag(whole).over(by_time).eqNullSafe(whole)).cast("int").alias("_opens"),
                          F.greatest(F.max("version").over(Window.partitionBy(key)), F.lit(1)).alias("_first"))
    numbered = changed.withColumn("_version", (F.col("_first") + F.sum("_opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("int"))
    periods = numbered.groupBy(key, "_version").agg(F.min("valid_from").alias("valid_from"), F.sum("snapshots").alias("snapshots"), F.first(whole).alias("_state"))
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("_version"))
    return periods.select(key, F.col("_version").alias("version"), "valid_from", following.alias("valid_to"), "snapshots", "_state.*")


def _snapshot_rows(snapshots: DataFrame, day: str) -> DataFrame:
    return snapshots.withColumnRenamed(day, "valid_from").withColumns({"version": F.lit(0), "snapshots": F.lit(1).cast("long")})


def _write(periods: DataFrame, folder: str, through: _dt.date) -> None:
    """Write the periods that ended, then the open ones: readers go by the last day whose open periods are there."""
    for part, rows in (("closed", periods.where("valid_to IS NOT NULL")), ("open", periods.where("valid_to IS NULL"))):
        rows.write.mode("overwrite").parquet(f"{folder}/{part}/through={through}")


def _read(spark: SparkSession, folder: str, part: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType(schema.fields).add("through", "date")).parquet(f"{folder}/{part}")


def start_history(snapshots: DataFrame, folder: str, key: str, through: _dt.date, day: str = "dt") -> None:
    """Begin a history in a new folder with all days of ``snapshots`` up to ``through``, in one pass."""
    _write(merge_periods(_snapshot_rows(snapshots.where(F.col(day) <= F.lit(through)), day), key), folder, through)


def add_snapshot(snapshot: DataFrame, folder: str, key: str, through: _dt.date, day: str = "dt") -> None:
    """Bring the history in ``folder`` up to date with the rows of one new day.

    The last day may be added again, which changes nothing if its rows are the same. An earlier day is refused,
    as later days already build on it.
    """
    spark, rows = snapshot.sparkSession, _snapshot_rows(snapshot.where(F.col(day) == F.lit(through)), day)
    written = spark.read.parquet(f"{folder}/open")
    days = written.agg(F.max("through").alias("last"), F.max(F.when(F.col("through") < F.lit(through), F.col("through"))).alias("before")).first()
    if days["before"] is None or days["last"] > through:
        raise ValueError(f"the history reaches {days['last']}; {through} cannot be added to it")
    current = written.where(F.col("through") == F.lit(days["before"])).drop("through", "valid_to")
    _write(merge_periods(current.unionByName(rows), key), folder, through)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """All periods of the history in ``folder`` as of its last day."""
    latest = spark.read.parquet(f"{folder}/open")
    last = latest.agg(F.max("through")).first()[0]
    schema = latest.drop("through").schema
    both = (_read(spark, folder, "open", schema).where(F.col("through") == F.lit(last))
            .unionByName(_read(spark, folder, "closed", schema).where(F.col("through") <= F.lit(last))))
    return both.drop("through")
