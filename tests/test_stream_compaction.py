"""Streaming partial aggregates with periodic compaction, across a restart."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortlab.streaming.events import file_stream, partial_batches


def _write_files(spark, folder, start, count):
    # made-up keyed counts for the test, one small file per batch
    for i in range(start, start + count):
        rows = [(f"k{(i * 7 + j) % 5}", i + j) for j in range(4)]
        spark.createDataFrame(rows, "key string, v long").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _run(spark, folder, out, compact_every):
    stream = spark.readStream.schema("key string, v long").option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(folder)

    def merge(parts):
        return parts.groupBy("key").agg(F.sum("v").alias("v"), F.sum("n").alias("n"))

    def partial(batch):
        return batch.groupBy("key").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("n"))

    partial_batches(stream, out, partial, merge, True, merge, compact_every)
    return {r.key: (r.v, r.n) for r in spark.read.parquet(out + "/result").collect()}


def _expected(spark, folder):
    df = spark.read.option("recursiveFileLookup", "true").parquet(folder)
    return {r.key: (r.v, r.n) for r in df.groupBy("key").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("n"))
            .collect()}


def test_compacted_results_match_plain_sums_across_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "src")
    _write_files(spark, src, 0, 5)
    first = _run(spark, src, os.path.join(root, "out"), compact_every=2)
    assert first == _expected(spark, src)
    assert sorted(os.listdir(os.path.join(root, "out", "compact"))) == ["upto=1", "upto=3"]
    _write_files(spark, src, 5, 4)
    second = _run(spark, src, os.path.join(root, "out"), compact_every=2)
    assert second == _expected(spark, src)
    assert "upto=7" in os.listdir(os.path.join(root, "out", "compact"))
    plain = _run(spark, src, os.path.join(root, "plain"), compact_every=0)
    assert plain == second


def test_files_that_arrived_together_are_one_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, out = f"{root}/counts.parquet", f"{root}/out"

    def total(rows):
        return rows.groupBy("key").agg(F.sum("v").alias("v"))

    for start, files, batches in ((0, 4, ["batch=0"]), (100, 3, ["batch=0", "batch=1"])):
        # made-up keyed counts for the test
        spark.range(start, start + 30, 1, files).select((F.col("id") % 3).alias("key"), F.col("id").alias("v")) \
            .write.mode("append").parquet(table)
        partial_batches(file_stream(spark, root, "counts"), out, total, total, True, total)
        assert sorted(name for name in os.listdir(f"{out}/partials") if name.startswith("batch=")) == batches
        got = {r.key: r.v for r in spark.read.parquet(f"{out}/result").collect()}
        assert got == {r.key: r.v for r in total(spark.read.parquet(table)).collect()}
