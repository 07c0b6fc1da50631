"""Streaming event staging and continuously maintained funnel counts.

Event logs are read as file streams. Staging appends through Spark's file sink, whose
checkpointed commit log makes each input file count exactly once across stops and restarts.
Counts that need global de-duplication (distinct users or orders) use ``foreachBatch``: each
micro-batch is reduced to pre-aggregated partial rows and written under its batch id, so a
replayed batch overwrites its own folder instead of adding rows twice; the small result table
is then rebuilt from the partials, compacted every few batches. No watermark is set, so no event is dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import experiment as ex
from cohortlab.operators.funnel import attribute_to_arms, match_steps
from cohortlab.plans import waitpage
from cohortlab.plans.waitpage_spec import DRIVER_FUNNELS, USER_FUNNELS, WAITPAGE_TEST
from cohortlab.session import output_path
from cohortlab.sources.tables import overwrite_table, table_path

JOB = "streams"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def file_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table read as a stream of files; the schema is taken from the Parquet footers.

    A batch takes every file that has arrived since the last one. A backlog thus costs one join to the cohort and one
    rebuild of the result, which would otherwise be repeated for each file and grow with the square of the history.

    A table stored as a folder is watched as that folder; a table stored as one file is
    watched in its parent folder through a file-name filter, so new files of other tables
    are never picked up.
    """
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def _staging_filter(events: DataFrame, names, spec: ex.ExperimentSpec) -> DataFrame:
    return events.where(F.col("dt").between(F.lit(spec.start), F.lit(spec.end)) & F.col("event").isin(list(names)))


def _run_to_end(writer, trigger_once: bool):
    query = (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")).start()
    if trigger_once:
        query.awaitTermination()
    return query


def stream_stage(spark: SparkSession, data_dir: str, table: str, names, columns: list, name: str,
                 spec: ex.ExperimentSpec = WAITPAGE_TEST, trigger_once: bool = True) -> DataFrame:
    """Append the window's funnel events of ``table`` to a staged table as files arrive."""
    out = output_path(spark, JOB, data_dir, name)
    staged = _staging_filter(file_stream(spark, data_dir, table), names, spec).select(*columns)
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", out + "/_checkpoint").option("path", out + "/data"))
    _run_to_end(writer, trigger_once)
    return spark.read.parquet(out + "/data")


def user_events_stream_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming staging of the customer funnel events; a restart resumes from the checkpoint."""
    return stream_stage(spark, data_dir, "user_events", WAITPAGE_TEST.user_events,
                        [F.to_date("datetime").alias("event_date"), "user_id", "event", "attribute"],
                        "user_events_stage")


def driver_events_stream_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming staging of the driver bid-funnel events; a restart resumes from the checkpoint."""
    return stream_stage(spark, data_dir, "driver_events", WAITPAGE_TEST.driver_events,
                        ["datetime", "driver_id", "event", "attribute"], "driver_events_stage")


def partial_batches(stream: DataFrame, out: str, partial: Callable[[DataFrame], DataFrame],
                    finalize: Callable[[DataFrame], DataFrame], trigger_once: bool = True,
                    merge: Callable[[DataFrame], DataFrame] | None = None, compact_every: int = 10) -> None:
    """Maintain ``out/result`` from per-batch partial aggregates kept in ``out/partials``.

    With ``merge`` (re-aggregating partial rows into the same shape), every ``compact_every``-th
    batch also writes ``out/compact/upto=<batch>``: the merge of all partials so far, built from
    the previous snapshot and the batches after it. Later rebuilds read the latest snapshot plus
    the partial folders after it, which the partition filter on ``batch`` prunes, so a long
    stream does not reread its whole history each batch. Snapshot points follow from the batch
    id alone; a replayed batch rewrites the same folders, and a missing snapshot (say after
    ``compact_every`` changed) falls back to reading every partial.
    """
    spark = stream.sparkSession

    def snapshot(batch_id: int) -> int:
        """Latest compaction point at or before ``batch_id``, or -1."""
        if merge is None or compact_every <= 0:
            return -1
        return (batch_id + 1) // compact_every * compact_every - 1

    def exists(path: str) -> bool:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def rows_upto(batch_id: int, base: int) -> DataFrame:
        """Partial rows of batches up to ``batch_id``, starting from snapshot ``base`` when it exists."""
        parts = spark.read.parquet(f"{out}/partials")
        if base >= 0 and exists(f"{out}/compact/upto={base}"):
            tail = parts.where((F.col("batch") > base) & (F.col("batch") <= batch_id)).drop("batch")
            return spark.read.parquet(f"{out}/compact/upto={base}").unionByName(tail)
        return parts.where(F.col("batch") <= batch_id).drop("batch")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{out}/partials/batch={batch_id}")
        point = snapshot(batch_id)
        if point == batch_id:
            merged = overwrite_table(merge(rows_upto(batch_id, point - compact_every)),
                                     f"{out}/compact/upto={point}")
            overwrite_table(finalize(merged), f"{out}/result")
        else:
            overwrite_table(finalize(rows_upto(batch_id, point)), f"{out}/result")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", out + "/_checkpoint")
    _run_to_end(writer, trigger_once)


def _tagged_events(spark: SparkSession, data_dir: str, spec: ex.ExperimentSpec) -> DataFrame:
    """Both event logs as one stream with a common shape: source, order key, actor, event, properties."""
    ue = _staging_filter(file_stream(spark, data_dir, "user_events"), spec.user_events, spec).select(
        F.lit("user").alias("source"), F.col("user_id").alias("actor"), "event", "attribute")
    de = _staging_filter(file_stream(spark, data_dir, "driver_events"), spec.driver_events, spec).select(
        F.lit("driver").alias("source"), F.col("driver_id").alias("actor"), "event", "attribute")
    return ue.unionByName(de)


def streaming_funnel_counts(spark: SparkSession, data_dir: str, trigger_once: bool = True) -> DataFrame:
    """Funnel step counts of all arms, kept up to date while event files arrive."""
    spec = WAITPAGE_TEST
    out = output_path(spark, JOB, data_dir, "funnel_step_counts")
    cohort = waitpage.order_cohort(spark, data_dir, spec, with_orderless_users=False)
    user_keys = overwrite_table(waitpage._cohort_order_keys(cohort, "order_uuid"), out + "/cohort_user_keys")
    driver_keys = overwrite_table(waitpage._cohort_order_keys(cohort, "order_display_id"),
                                  out + "/cohort_driver_keys")

    def partial(batch: DataFrame) -> DataFrame:
        u = match_steps(batch.where(F.col("source") == "user"), USER_FUNNELS,
                        F.try_element_at("attribute", F.lit("order_uuid")), "actor")
        d = match_steps(batch.where(F.col("source") == "driver"), DRIVER_FUNNELS,
                        F.try_element_at("attribute", F.lit("order_display_id")), "actor")
        return u.withColumn("source", F.lit("user")).unionByName(d.withColumn("source", F.lit("driver")))

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("source", "funnel", "step", "dedupe", "order_key", "actor").agg(
            F.sum("events").alias("events"))

    def finalize(partials: DataFrame) -> DataFrame:
        merged = merge(partials)
        u = attribute_to_arms(merged.where(F.col("source") == "user").drop("source"), user_keys, USER_FUNNELS)
        d = attribute_to_arms(merged.where(F.col("source") == "driver").drop("source"), driver_keys,
                              DRIVER_FUNNELS)
        return u.unionByName(d)

    partial_batches(_tagged_events(spark, data_dir, spec), out, partial, finalize, trigger_once, merge)
    return spark.read.parquet(out + "/result")


def hourly_arm_event_counts_stream(spark: SparkSession, data_dir: str, trigger_once: bool = True) -> DataFrame:
    """Per arm, hour and funnel event: events and distinct orders, updated as files arrive."""
    spec = WAITPAGE_TEST
    out = output_path(spark, JOB, data_dir, "hourly_arm_event_counts")
    cohort = waitpage.order_cohort(spark, data_dir, spec, with_orderless_users=False)
    pairs = overwrite_table(cohort.where(F.col("order_uuid").isNotNull())
                            .select("group_name", "order_uuid").distinct(), out + "/cohort_pairs")
    events = _staging_filter(file_stream(spark, data_dir, "user_events"), spec.user_events, spec)

    def partial(batch: DataFrame) -> DataFrame:
        keyed = batch.select(F.date_trunc("hour", "datetime").cast("timestamp_ntz").alias("hour"), "event",
                             F.try_element_at("attribute", F.lit("order_uuid")).alias("order_uuid"))
        counted = keyed.where(F.col("order_uuid").isNotNull()).groupBy("hour", "event", "order_uuid").agg(
            F.count(F.lit(1)).alias("events"))
        return counted.join(pairs, "order_uuid", "inner")

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("hour", "event", "order_uuid", "group_name").agg(F.sum("events").alias("events"))

    def finalize(partials: DataFrame) -> DataFrame:
        return partials.groupBy("group_name", "hour", "event").agg(
            F.sum("events").cast("bigint").alias("events"), F.count_distinct("order_uuid").alias("orders"))

    partial_batches(events, out, partial, finalize, trigger_once, merge)
    return spark.read.parquet(out + "/result")


