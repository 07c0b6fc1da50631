"""Table access.

Inputs are Parquet datasets named ``<data_dir>/<table>.parquet`` (a file or a folder of
files, possibly partitioned by ``dt``). Filters on ``dt`` are written against the bare
column so that Spark prunes partitions and pushes the predicate into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole table (a staged table or a saved dataset)."""
    return spark.read.parquet(table_path(data_dir, name))


def _date(value: str | _dt.date) -> Column:
    return F.lit(value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value))


def scan_snapshot(df: DataFrame, day: str | _dt.date, column: str = "dt") -> DataFrame:
    """Rows of one snapshot day. A snapshot holds rows created on earlier days, so read one day only."""
    return df.where(F.col(column) == _date(day))


def scan_date_range(df: DataFrame, start: str | _dt.date, end: str | _dt.date,
                    column: str = "dt") -> DataFrame:
    """Rows of an inclusive range of days of an incremental table."""
    return df.where(F.col(column).between(_date(start), _date(end)))


def inline_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A small literal lookup table."""
    return spark.createDataFrame(list(rows), schema)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table.

    Spark's file commit protocol publishes files only when the job commits, so a rerun over
    the same inputs leaves the same contents and a failed run is repaired by running again.
    Reading the result back also cuts the lineage for the jobs that consume it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
