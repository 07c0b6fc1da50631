"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortlab.llm.common import block_tasks, run_folder, stored
from cohortlab.llm.components import connected_components

SHINGLE_WORDS = 5
#: Registers of a sketch; each holds a leading-zero count and this many mantissa bits.
REGISTERS, MANTISSA_BITS = 128, 10
#: Bands of registers that make two documents candidates when they agree. At a similarity of 0.8, two
#: documents agree in none of the bands with a chance of 2 in a million, at 0.85 of 1 in 100 million.
BANDS, BAND_REGISTERS = 25, 4
#: Pairs whose estimated similarity is this far below the threshold, six standard errors, are not confirmed.
ESTIMATE_MARGIN = 0.2
#: Documents that are compared in one task.
TASK_DOCUMENTS = 1000
#: Bytes of text that are cut into shingles at a time; a longer text is taken whole.
SLICE_BYTES = 500_000

_BUCKET_BITS = REGISTERS.bit_length() - 1
_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
#: For each register, the order in which it looks for a filled bucket: its own first, then others to copy.
_LOAN_ORDER = np.array([np.append(k, order[order != k]) for k in range(REGISTERS) for order in [_rng.permutation(REGISTERS)]])


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a column ``text`` into slices of about ``SLICE_BYTES`` of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    borders = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES)) + 1
    for start, end in zip([0, *borders.tolist()], [*borders.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct five-word shingles, text after text, and how many each text has.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Fewer than five words are one
    shingle; without words the set is empty. A word that many of the texts hold is hashed once.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    encoded = split.flatten().dictionary_encode()
    vocabulary, words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), encoded.indices.to_numpy()
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))
    filled = (vocabulary != b"")[words]  # blanks at a text's ends leave empty words
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))[filled]
    n_words = np.bincount(text, minlength=len(texts))

    # a text of fewer than five words gets places of hash 0 behind them, which add nothing to its shingle
    places = np.where(n_words > 0, np.maximum(n_words, SHINGLE_WORDS), 0)
    placed = np.zeros(places.sum(), np.uint64)
    placed[np.arange(len(text)) + (np.cumsum(places - n_words) - (places - n_words))[text]] = hashes[words[filled]]
    sizes = np.maximum(places - SHINGLE_WORDS + 1, 0)
    text = np.repeat(np.arange(len(texts)), sizes)
    starts = np.arange(len(text)) + (np.cumsum(places - sizes) - (places - sizes))[text]
    total = np.minimum(n_words, SHINGLE_WORDS).astype(np.uint64)[text]
    for k, factor in enumerate(_FACTORS):
        total += placed[starts + k] * factor

    shingles, ends = _mix(total), np.cumsum(sizes)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        shingles[start:end].sort()
    first = np.ones(len(shingles), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[first], np.bincount(text[first], minlength=len(texts))


def sketch(shingles: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """HyperMinHash registers (uint16) of a non-empty sorted set, or a row for each of several sets of these sizes.

    A hash's upper bits choose its bucket; the smallest rest in the bucket is kept as its number of leading
    zeros and the bits after its first one. An empty bucket copies a filled one, chosen by a fixed order, so
    registers of small sets still agree with a chance of about the sets' similarity.
    """
    if sizes is None:
        return sketch(shingles, np.array([len(shingles)]))[0]
    bucket = np.repeat(np.arange(len(sizes)) * REGISTERS, sizes) + (shingles >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    mantissa, exponent = np.frexp((shingles[first] << np.uint64(_BUCKET_BITS)).astype(float) + 1)
    zeros = np.maximum(0, 64 - exponent).astype(np.uint16)
    bits = np.minimum((mantissa * 2 - 1) * 2**MANTISSA_BITS, 2**MANTISSA_BITS - 1).astype(np.uint16)
    registers, filled = np.zeros((len(sizes), REGISTERS), np.uint16), np.zeros((len(sizes), REGISTERS), bool)
    registers.flat[bucket[first]] = (zeros << np.uint16(MANTISSA_BITS)) | bits
    filled.flat[bucket[first]] = True

    row, empty = np.nonzero(~filled & filled.any(1, keepdims=True))
    for order in _LOAN_ORDER.T[1:]:
        if not len(row):
            break
        lent = filled[row, order[empty]]
        registers[row[lent], empty[lent]] = registers[row[lent], order[empty[lent]]]
        row, empty = row[~lent], empty[~lent]
    return registers


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Chance that registers of two unrelated sets of n and m shingles agree.

    Both smallest values must have the same number of leading zeros and then the same mantissa.
    """
    levels = 2.0 ** -np.arange(0, 2**(16 - MANTISSA_BITS) - 1)
    at = lambda size: (1 - levels / 2) ** (np.maximum(size, REGISTERS)[..., None] / REGISTERS) - (1 - levels) ** (
        np.maximum(size, REGISTERS)[..., None] / REGISTERS)
    return (at(n) * at(m)).sum(-1) / 2**MANTISSA_BITS


def estimated_similarity(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch to each row of others, corrected for chance agreement."""
    agree, chance = (a == b).mean(-1), chance_agreement(n, m)
    return np.clip((agree - chance) / (1 - chance), 0, 1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in text_slices(batch)):
        shingles, sizes = shingle_sets(part.column("text"))
        some = sizes > 0
        sums, xors = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
        if some.any():
            starts = (np.cumsum(sizes) - sizes)[some]
            sums[some] = np.add.reduceat(shingles, starts)
            xors[some] = np.bitwise_xor.reduceat(_mix(shingles + np.uint64(1)), starts)
        registers = np.ascontiguousarray(sketch(shingles, sizes)[some, :BANDS * BAND_REGISTERS]).view(np.uint64)
        bands = _mix(registers + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
        offsets = np.append(0, np.cumsum(some * BANDS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums.view(np.int64)), pa.array(xors.view(np.int64)),
             pa.ListArray.from_arrays(offsets, bands.ravel())], ["doc_id", "n_shingles", "set_sum", "set_xor", "bands"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.flatnonzero(held > 1)
    place = np.full(len(values), -1)
    place[order] = np.arange(len(order))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(order), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held_by = np.zeros((len(sets), min(4096, len(order) - start)), np.float32)
        held_by[owner[a:b], column[a:b] - start] = 1
        counts += held_by @ held_by.T
    return counts


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links of a spanning forest over all pairs with 100 * shared >= percent * union.

    Sketches first leave out documents that look like no other; the rest are confirmed on full sets.
    """
    sizes = np.array([len(s) for s in sets])
    registers = sketch(np.concatenate(sets), sizes)
    close = np.zeros(len(sets), bool)
    for k in range(len(sets) - 1):
        alike = estimated_similarity(registers[k], registers[k + 1:], sizes[k:k + 1], sizes[k + 1:]) >= percent / 100 - ESTIMATE_MARGIN
        close[k] |= alike.any()
        close[k + 1:] |= alike
    chosen = np.flatnonzero(close)
    if not len(chosen):
        return
    shared = shared_counts([sets[k] for k in chosen])
    union = sizes[chosen][:, None] + sizes[chosen][None] - shared
    linked = 100 * shared.astype(np.int64) >= percent * union.astype(np.int64)
    unseen = np.ones(len(chosen), bool)
    for root in range(len(chosen)):
        if not unseen[root]:
            continue
        unseen[root], frontier = False, [root]
        while frontier:
            k = frontier.pop()
            found = np.flatnonzero(linked[k] & unseen)
            unseen[found] = False
            frontier.extend(found.tolist())
            yield from ((int(ids[chosen[k]]), int(ids[chosen[f]])) for f in found)


def near_duplicate_groups(documents: DataFrame, folder: str, percent: int = 80) -> DataFrame:
    """Group documents whose five-word shingle sets are alike: 100 * shared >= percent * union.

    ``documents`` has doc_id (long, unique, not null) and text; other columns are ignored. Equal sets are one class, and
    only its smallest doc_id is compared. Sketch bands name candidates: a band's documents are tied to its
    smallest, and candidates tied together are compared on their full sets in tasks of a bounded size.
    Pairs are never written out, only the links that hold a group together.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links, itself included) and
    kept (doc_id = component_id). Null, empty and blank texts have an empty set and no links.
    """
    documents = documents.select("doc_id", "text")
    sketches = stored(documents.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_sum long, set_xor long, bands array<long>"), folder, "sketches")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = (sketches.where("n_shingles > 0").groupBy(*same_set)
               .agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("first_id")))
    classes = stored(classes, folder, "classes")

    banded = classes.select(F.explode("bands").alias("band"), F.col("first_id").alias("doc_id"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    ties = banded.join(shared.select("band", "a"), "band").select("a", F.col("doc_id").alias("b"))
    candidates = connected_components(ties, f"{folder}/candidates").select(F.col("node").alias("doc_id"),
                                                                          F.col("component_id").alias("tied"))

    def confirm(group: pa.Table) -> pa.Table:
        sets = []
        for part in (part for batch in group.to_batches() for part in text_slices(batch)):
            shingles, sizes = shingle_sets(part.column("text"))
            sets += np.split(shingles, np.cumsum(sizes)[:-1])
        pairs = np.array(list(linked_pairs(group["doc_id"].to_numpy(), sets, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    tasks = block_tasks(candidates, "tied", "doc_id", TASK_DOCUMENTS)
    links = (documents.join(tasks.hint("merge"), "doc_id").groupBy("tied", "task_i", "task_j")
             .applyInArrow(confirm, "a long, b long"))
    groups = connected_components(links, f"{folder}/groups")

    grouped = (classes.join(groups, classes["first_id"] == groups["node"], "left")
               .select(*same_set, F.coalesce("component_id", "first_id").alias("component_id")))
    return (sketches.drop("bands").join(grouped, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85: doc_id, n_shingles, component_id, kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(documents, run_folder(spark, "near-duplicates"), 85)
