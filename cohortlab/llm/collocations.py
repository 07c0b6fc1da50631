"""Phrases whose words keep company: stripes count what follows each word, one phrase length after another."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from cohortlab.llm.common import run_folder, stored

#: Language of documents that name none.
NO_LANGUAGE = "und"
#: Borders of pieces, within which phrases lie.
PIECE_BORDERS = r"[.,;:!?\x0A-\x0D]+"
#: Bytes of text that a task counts at a time.
COUNTED_BYTES = 16_000_000
#: A word is wide if it makes up one in so many of all words, so there are never more wide words than this.
WIDE_SHARE = 1000
#: Bits of the filter of frequent phrases. It has this size for every corpus; a fuller filter lets more rare
#: phrases through, which costs time and changes nothing.
FILTER_BITS = 2**26


def joined(*words: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of texts and each word's number in text order, with -1 at the end of every piece."""
    lowered = pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    spaced = pc.replace_substring(pc.replace_substring_regex(lowered, PIECE_BORDERS, " . "), "\t", " ")
    words = pc.split_pattern(joined(spaced, pa.scalar(".", pa.large_string())), " ").flatten().dictionary_encode()
    numbers, vocabulary = words.indices.to_numpy(), words.dictionary
    blank = vocabulary.index("").as_py()
    numbers = numbers[numbers != blank].astype(np.int64)
    numbers[numbers == vocabulary.index(".").as_py()] = -1
    return vocabulary, numbers


def word_hashes(lang: str, words: Iterable[str]) -> np.ndarray:
    return np.fromiter((xxh64_intdigest(f"{lang} {word}") for word in words), np.uint64)


def phrase_hashes(words: Iterable[np.ndarray]) -> np.ndarray:
    """Hashes of phrases from those of their words, an array for each place in the phrase."""
    def step(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
        mixed = (phrase ^ (phrase >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
        return mixed ^ (mixed >> np.uint64(32))
    return reduce(step, words)


def stripes(lang: str, texts: pa.Array, size: int, shards: int, frequent: np.ndarray | None, wide: np.ndarray | None,
            shares: np.ndarray | None) -> pa.RecordBatch:
    """Count phrases of ``size`` words as stripes: what follows each first word, and how often.

    Only phrases whose first and last ``size - 1`` words both pass the filter ``frequent`` are counted. Stripes of
    words whose hashes are in ``wide`` (in order) are dealt into parts by what follows, so that several tasks merge
    them: as large a part of ``shards`` as the word's share of all words. Single words follow an empty first word whose
    share is 1, and their total stands beside a null.
    """
    vocabulary, words = split_words(texts)
    hashes = word_hashes(lang, vocabulary.to_pylist())
    ends = np.flatnonzero(words < 0)
    to_end = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(words))
    starts = to_end >= size
    parts = np.full(len(vocabulary), shards, np.uint64)
    if size > 1:
        at = np.flatnonzero(to_end >= size - 1)
        known = phrase_hashes(hashes[words[at + k]] for k in range(size - 1))
        place = known % np.uint64(64 * len(frequent))
        passed = np.zeros(len(words) + 1, bool)
        passed[at] = frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)
        starts &= passed[:-1] & passed[1:]
        is_wide = np.isin(hashes, wide)
        parts[:] = 1
        parts[is_wide] = np.ceil(shares * shards)[np.searchsorted(wide, hashes[is_wide])]
    at = np.flatnonzero(starts)

    first, rest = words[at] if size > 1 else np.zeros(len(at), np.int64), range(min(1, size - 1), size)
    following = words[at + rest[0]]
    for k in rest[1:]:
        following = np.unique(following * len(vocabulary) + words[at + k], return_inverse=True)[1]
    shard = (phrase_hashes(hashes[words[at + k]] for k in rest) % parts[words[at]]).astype(np.int64)
    n_following = following.max(initial=0) + 1
    distinct, found, counts = np.unique((first * shards + shard) * n_following + following, return_index=True, return_counts=True)
    heads = np.flatnonzero(np.diff(distinct // n_following, prepend=-1))

    seen = at[found]
    following = [vocabulary.take(pa.array(words[seen + k])) for k in rest]
    following = joined(*following) if len(rest) > 1 else following[0]
    first = vocabulary.take(pa.array(words[seen[heads]])) if size > 1 else pa.array([""] * len(heads), pa.large_string())
    shard = shard[found[heads]]
    heads = np.append(heads, len(distinct)).astype("i4")
    stripe = pc.binary_join(pa.ListArray.from_arrays(heads, following.cast(pa.string())), ",")
    if size == 1:
        first, stripe = pa.concat_arrays([first, pa.array([""], pa.large_string())]), pa.concat_arrays([stripe, pa.nulls(1, pa.string())])
        shard, counts, heads = np.append(shard, 0), np.append(counts, len(at)), np.append(heads, heads[-1] + 1).astype("i4")
    return pa.RecordBatch.from_pydict({
        "lang": pa.array([lang] * len(first), pa.string()), "first": first.cast(pa.string()), "shard": pa.array(shard, pa.int32()),
        "following": stripe, "counts": pa.ListArray.from_arrays(heads, pa.array(counts, pa.int64()))})


def count_phrases(documents: DataFrame, size: int, least: int, *filters: np.ndarray) -> DataFrame:
    """Phrases of ``size`` words that occur at least ``least`` times in a language: lang, prefix, word, phrase, f.

    Stripes travel whole, with what follows as one text, and are merged phrase by phrase where they meet. ``filters`` are
    those of ``prefix_filters``.
    """
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(filters or (None, None, None))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bytes = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            for lang in pc.unique(table["lang"]).to_pylist():
                texts = table.filter(pc.equal(table["lang"], lang))["text"].cast(pa.large_string()).combine_chunks()
                yield stripes(lang, texts, size, shards, *shared.value)

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held.append(batch.slice(start, 1000))
                held_bytes += pc.sum(pc.binary_length(held[-1].column("text"))).as_py() or 0
                if held_bytes >= COUNTED_BYTES:
                    yield from counted()
                    held, held_bytes = [], 0
        if held:
            yield from counted()

    counted = documents.mapInArrow(count, "lang string, first string, shard int, following string, counts array<long>")
    # no word holds a comma, which ends pieces
    following = F.coalesce(F.split("following", ","), F.array(F.lit(None).cast("string")))
    entry = F.explode(F.arrays_zip(following.alias("rest"), F.col("counts").alias("n"))).alias("entry")
    phrase = F.ltrim(F.concat_ws(" ", "first", "rest"))
    return (counted.repartition("lang", "first", "shard").select("lang", "first", "shard", entry)
            .groupBy("lang", "first", "shard", F.col("entry.rest").alias("rest")).agg(F.sum("entry.n").alias("f"))
            .where((F.col("f") >= least) | F.col("rest").isNull())
            .select("lang", F.substring_index(phrase, " ", size - 1).alias("prefix"), F.substring_index("rest", " ", -1).alias("word"),
                    phrase.alias("phrase"), "f"))


def prefix_filters(phrases: DataFrame, words: DataFrame, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bit filter of fixed size that every phrase of the table passes, hashes of wide words in order, and their shares."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, split = batch.column(0).to_pylist(), [phrase.split(" ") for phrase in batch.column(1).to_pylist()]
            hashes = np.array([word_hashes(lang, words) for lang, words in zip(langs, split)], np.uint64)
            if len(hashes):
                yield pa.RecordBatch.from_pydict({"place": (phrase_hashes(hashes.T) % np.uint64(FILTER_BITS)).astype("i8")})

    filled = (phrases.select("lang", "phrase").mapInArrow(places, "place long")
              .groupBy(F.expr("place div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(place % 64 AS INT)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    wide = words.where(F.col("f") * WIDE_SHARE >= n_words).select("lang", "word", "f").collect()
    hashes = np.array([word_hashes(lang, [word])[0] for lang, word, _ in wide], np.uint64)
    order = np.argsort(hashes)
    return bits, hashes[order], np.array([f / n_words for *_, f in wide], float)[order]


def find_collocations(documents: DataFrame, folder: str, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of each language, from whole texts.

    ``documents`` has text and lang; other columns are ignored. A null text is empty, a null lang is ``und``. Texts are
    lower-cased (A-Z) and cut into pieces at punctuation and line ends, and these into words at blanks. A phrase's
    frequency a counts all its occurrences within pieces. Cut after its first words, a phrase scores
    floor(2000000 * a / (l + r)) from the frequencies l and r of both parts; its lowest cut counts, of equal ones the first. A phrase
    goes if a longer one that holds it occurs at least 0.8 times as often: one more word decides, as a phrase
    is never more frequent than a part of it.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score. Repeated rows count again; an
    empty table gives an empty result.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text IS NOT NULL")
    words = stored(count_phrases(texts, 1, least), folder, "phrases-1")
    levels = [words.where("word IS NOT NULL")]
    n_words = words.where("word IS NULL").agg(F.sum("f")).first()[0] or 0
    for size in range(2, longest + 1):
        levels.append(stored(count_phrases(texts, size, least, *prefix_filters(levels[-1], levels[0], n_words)), folder, f"phrases-{size}"))
    known = reduce(DataFrame.union, levels).select("lang", "phrase", "f")

    longer = reduce(DataFrame.union, levels[2:]) if levels[2:] else levels[0].limit(0)
    inner = F.explode(F.array("prefix", F.expr("substring(phrase, locate(' ', phrase) + 1)")))
    held = longer.select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("within"))

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    first, rest = (known.select("lang", F.col("phrase").alias(name), F.col("f").alias(count)) for name, count in (("head", "l"), ("tail", "r")))
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    scored = (reduce(DataFrame.union, levels[1:]).join(held, ["lang", "phrase"], "left")
              .where(F.col("within").isNull() | (exact("within") * 5 < exact("f") * 4))
              .select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words")).withColumn("k", cut)
              .withColumn("head", part(F.lit(1), F.col("k"))).withColumn("tail", part(F.col("k") + 1, F.size("words")))
              .join(first, ["lang", "head"]).join(rest, ["lang", "tail"])
              .withColumn("score", F.expr("CAST(2000000 * CAST(a AS DECIMAL(20,0)) AS DECIMAL(30,0)) div (CAST(l AS DECIMAL(20,0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"))

    # the best of every share first, so that no task sorts a whole language
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    for keys in (["lang", "share"], ["lang"]):
        scored = (scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
                  .where(F.col("rank") <= top))
    totals = words.where("word IS NULL").select("lang", F.col("f").alias("n"))
    return scored.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language over all documents."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "collocations"))
