"""Mixtures of sources by weight, as a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab.llm.common import WORD, run_folder, stored

BLOCK_WORDS = 512
GOLDEN = 0.6180339887498949
#: Cells of the unit interval that slots and sources are joined on.
CELLS = 65_536


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """Split ``share`` of all words among sources by weight, none above ``repeats`` times its own words.

    ``sizes`` has key and source_size, ``weights`` key and weight. What a full source cannot take is shared
    again by weight, in as many passes as sources keep filling up. Returns key, source_size, target.
    """
    table = sizes.join(weights, "key").withColumn("most", F.col("source_size") * float(repeats))
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    level, before = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        taken, open_weight, n = table.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                          F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if n == before or not open_weight:
            break
        before, level = n, (total - taken) / open_weight
    return table.select("key", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def _running(df: DataFrame, key: str, order: str, chunk: Column, size: Column) -> DataFrame:
    """Add ``before``: the sum of ``size`` over a key's earlier rows.

    Sums over chunks come first, so no key's rows meet in one task.
    """
    df = df.withColumn("_chunk", chunk).withColumn("_size", size)
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "_chunk").orderBy(order, *(["doc_id"] if "doc_id" in df.columns else [])).rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = (df.groupBy(key, "_chunk").agg(F.sum("_size").alias("_sum"))
              .select(key, "_chunk", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    return (df.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0))).join(chunks, [key, "_chunk"])
            .withColumn("before", F.col("_start") + F.col("_inside")).drop("_chunk", "_size", "_inside", "_start"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Order in which blocks of the sources are read: slot, key, block and words.

    Slot n's point, n times the golden ratio without its whole part, falls into one source's stretch of the
    cumulative weights, so every run of slots holds the sources in nearly the target shares. A source's
    slots read its blocks in turn; its last block is cut at the target, and blocks that its slots did not
    reach follow at the end.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    if not total:
        return targets.sparkSession.createDataFrame([], "slot long, key string, block long, words long")
    high = F.sum("target").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)) / total
    lines = (targets.where("target > 0").withColumn("high", high).withColumn("low", F.col("high") - F.col("target") / total)
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)))))
    n = int(total // block_words)
    slots = (targets.sparkSession.range(n).withColumn("point", F.expr(f"(id + 1) * {GOLDEN}D - floor((id + 1) * {GOLDEN}D)"))
             .withColumn("cell", F.floor(F.col("point") * CELLS)))
    dealt = slots.join(lines, "cell").where("low <= point AND point < high").select("key", F.col("id").alias("slot"))
    ranked = _running(dealt, "key", "slot", F.expr("slot div 65536"), F.lit(1)).select("slot", "key", F.col("before").alias("block"))
    needed = F.ceil(F.col("target") / block_words)
    reached = dealt.groupBy("key").agg(F.count(F.lit(1)).alias("reached"))
    late = (targets.where("target > 0").join(reached, "key", "left").withColumn("reached", F.coalesce("reached", F.lit(0)))
            .where(F.col("reached") < needed)
            .select(F.lit(n).cast("long").alias("slot"), "key", F.explode(F.sequence("reached", needed - 1)).alias("block")))
    return (ranked.union(late).join(targets, "key")
            .withColumn("words", F.least(F.lit(block_words), F.round("target").cast("long") - F.col("block") * block_words))
            .where("words > 0").select("slot", "key", "block", "words"))


def mix_sources(documents: DataFrame, weights: DataFrame, folder: str, share: float = 1.5, repeats: int = 2,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that each source gives words near its weight's share of the whole.

    ``documents`` has doc_id (unique), text and source, ``weights`` source and weight (above 0); other columns are ignored.
    The mix holds ``share`` times all words, no source more than ``repeats`` times its own. A source's
    documents are shuffled by a fixed hash and laid end to end, and again for each repeat; the schedule reads
    this line in equal blocks. Runs over the same rows agree. A null source is a source; a null, empty or
    blank text has no words and is never taken.

    Returns two tables: documents with doc_id, source, size, source_size and target, and the mix with slot,
    doc_id, from_word and words, a row for each stretch of a document in a block.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key")
    sized = stored(documents.select("doc_id", "source", key, word_count(F.col("text")).alias("size"),
                                    F.xxhash64("doc_id").alias("place")), folder, "sizes")
    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights.select(key, "weight"), share, repeats), folder, "targets")

    line = _running(sized.where("size > 0"), "key", "place", F.shiftright("place", 52), F.col("size"))
    passes = (line.join(targets, "key").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("start", F.col("before") + F.col("pass") * F.col("source_size")).where("start < target"))
    spans = passes.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    begin = F.greatest("start", F.col("block") * block_words)
    mix = (spans.join(schedule(targets, block_words), ["key", "block"])
           .select("slot", "doc_id", (begin - F.col("start")).alias("from_word"), (end - begin).alias("words")).where("words > 0"))
    return sized.join(targets, "key").select("doc_id", "source", "size", "source_size", "target"), mix


def cycled_weights(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Give sources these weights in turn, in code-point order with null last: source, weight."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (documents.select("source").distinct()
            .select("source", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight")))


def words_taken(documents: DataFrame, folder: str) -> DataFrame:
    """How many words of every document the mix takes: doc_id, source, size, source_size, target, taken."""
    sized, mix = mix_sources(documents, cycled_weights(documents), folder)
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source: doc_id, size, source_size, target, taken."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return words_taken(documents, run_folder(spark, "mixing")).drop("source")
