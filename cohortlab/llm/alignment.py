"""Alignment of two tokenizers' tokens on the same texts, with corpus-wide counts of linked tokens.

Tokens are linked where their byte ranges end together. The counts come from an external count: every task
writes its pair-document records as sorted, zstandard-compressed runs, dealt into buckets by the second
tokenizer's token; a heap merge of each bucket's runs counts the pairs in the order of that token, which shows its
highest count; and the runs are then read once more to give each document its share.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.chunks import ChunkTable, text_slices
from cohortlab.llm.common import run_folder, stored
from cohortlab.llm.pieces import MARKER, model_path

BYTE_MODEL_FILE = "byte_bpe_50k.json"
#: Both tokenizers start a new token at a space between another character and no white space.
SHARED_BORDERS = f"(?<=[^ {MARKER}])(?= \\S)"
#: Buckets that a run's pairs are dealt into, links that fill a run, and runs that are merged at a time.
BUCKETS, RUN_LINKS, MERGED_RUNS = 8, 2_000_000, 64
#: Bits that hold an A token's id in a link; its B token's id stands above them.
ID_BITS = 20
#: Chunks that are encoded as one text, and such texts that are encoded at a time.
JOINED_CHUNKS = 50
#: Bytes of text that are aligned at a time, and characters of chunks that a worker remembers. A chunk's groups and links
#: take several times the memory of its characters.
SLICE_BYTES, REMEMBERED_CHARACTERS = 1_000_000, 1_000_000
#: Rows of the written alignment: a document's, or a run's of one bucket.
ALIGNED = pa.schema({
    "run": pa.int64(), "row": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_links": pa.int64(),
    "groups": pa.string(), "bucket": pa.int32(), "pairs": pa.binary(), "members": pa.binary()})
ALIGNED_SCHEMA = ("run long, row int, doc_id long, n_a long, n_b long, n_links long, groups string, "
                  "bucket int, pairs binary, members binary")


def byte_symbols() -> dict[str, int]:
    """The byte that each character stands for in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, the other bytes in order for U+0100 and on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


class Aligner:
    """Encodes chunks by a byte-level tokenizer (A) and a piece model (B) and cuts the tokens into groups."""

    def __init__(self, byte_model: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self._a, self._b = Tokenizer.from_file(byte_model), SentencePieceProcessor(model_file=piece_model)
        self._a.encode_special_tokens = True
        symbols = byte_symbols()
        entries = sorted((n, token) for token, n in self._a.get_vocab().items())
        self.a_bytes = {n: bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode() for n, token in entries}
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(n) else piece.replace(MARKER, " ").encode()
                        for n in range(self._b.get_piece_size()) for piece in [self._b.id_to_piece(n)]]
        self._a_lengths = np.array([len(self.a_bytes.get(n, b"")) for n in range(max(self.a_bytes) + 1)])
        self._b_lengths = np.array(list(map(len, self.b_bytes)))
        ids = range(max(len(self._a_lengths), len(self.b_bytes)))
        self._names = np.array([[f"{n}{mark}" for n in ids] for mark in ",|;"], object)
        self._chunks = ChunkTable(SHARED_BORDERS, self._align, REMEMBERED_CHARACTERS)

    def _encode_a(self, chunks: list[str]) -> np.ndarray:
        """Ids of all chunks, many of which are encoded as one text: only white space after a chunk's first space
        could join with the chunk before."""
        starts = [k for k, chunk in enumerate(chunks) if k % JOINED_CHUNKS == 0 or chunk[1:2].isspace()]
        joined = ["".join(chunks[start:end]) for start, end in zip(starts, [*starts[1:], None])]
        return np.concatenate([np.array(found.ids, np.int64) for k in range(0, len(joined), JOINED_CHUNKS)
                               for found in self._a.encode_batch_fast(joined[k:k + JOINED_CHUNKS], add_special_tokens=False)])

    def _groups(self, chunks: list[str], b_lists: list[list[int]]) -> Iterator[tuple[str, bytes, int, int]]:
        """Groups of chunks that both tokenizers give back byte for byte, worked out for all of them at once."""
        a, b = self._encode_a(chunks), np.fromiter(chain.from_iterable(b_lists), np.int64)
        chunk_ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        a_ends, b_ends = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])
        if a_ends[-1] != chunk_ends[-1]:
            raise ValueError("the first tokenizer must keep every byte of a text")
        at_a, at_b = np.zeros((2, chunk_ends[-1] + 1), bool)
        at_a[a_ends], at_b[b_ends] = True, True
        a_last, b_last = at_b[a_ends], at_a[b_ends]
        links = (b[b_last] << ID_BITS | a[a_last]).tobytes()

        # each group's A tokens stand before its B tokens
        a_tokens, b_tokens = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
        texts = np.empty(len(a) + len(b), object)
        texts[np.arange(len(a)) + np.append(0, b_tokens)[np.cumsum(a_last) - a_last]] = self._names[np.where(a_last, 1, 0), a]
        texts[np.arange(len(b)) + a_tokens[np.cumsum(b_last) - b_last]] = self._names[np.where(b_last, 2, 0), b]
        a_to, b_to = np.searchsorted(a_ends, chunk_ends) + 1, np.searchsorted(b_ends, chunk_ends) + 1
        n_a, n_b, ends = np.diff(a_to, prepend=0).tolist(), np.diff(b_to, prepend=0).tolist(), (a_to + b_to).tolist()
        links_to = (8 * np.cumsum(a_last)[a_to - 1]).tolist()
        texts = texts.tolist()
        for start, end, link, link_to, in_a, in_b in zip([0, *ends], ends, [0, *links_to], links_to, n_a, n_b):
            yield "".join(texts[start:end]), links[link:link_to], in_a, in_b

    def _align(self, chunks: list[str]) -> list[tuple[str, bytes, int, int] | None]:
        """Each chunk's groups as text, its links, and its numbers of A and B tokens; None if B's bytes differ."""
        b_lists, b_bytes = self._b.encode([chunk[1:] for chunk in chunks], num_threads=1), self.b_bytes.__getitem__
        same = [b"".join(map(b_bytes, b)) == chunk.encode() for chunk, b in zip(chunks, b_lists)]
        groups = self._groups(list(compress(chunks, same)), list(compress(b_lists, same))) if any(same) else iter(())
        return [next(groups) if kept else None for kept in same]

    def align(self, texts: list[str]) -> Iterator[tuple[str, bytes, int, int]]:
        """As ``_align`` for whole texts, with a space before each; without tokens if empty or the bytes differ."""
        for text, entries in zip(texts, self._chunks.entries([f" {text}" for text in texts])):
            if not text or None in entries:
                yield "", b"", 0, 0
            else:
                groups, links, n_a, n_b = zip(*entries)
                yield "".join(groups)[:-1], b"".join(links), sum(n_a), sum(n_b)


@lru_cache(maxsize=1)
def aligner(byte_model: str, piece_model: str) -> Aligner:
    return Aligner(byte_model, piece_model)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length and type as one zstandard frame."""
    return zstandard.ZstdCompressor(level=3, write_content_size=True).compress(np.stack(columns).tobytes())


def unpacked(frame: bytes, columns: int, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(frame), dtype).reshape(columns, -1)


def sorted_runs(links: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Turn links of numbered documents into one sorted run per bucket.

    A run holds its pairs with their links and numbers of documents, and for each pair the documents with their links.
    """
    width = int(rows.max(initial=0)) + 1
    keys, held = np.unique(links * width + rows, return_counts=True)
    pairs, documents = np.divmod(keys, width)
    buckets = (pairs >> ID_BITS) % BUCKETS
    for bucket in np.unique(buckets).tolist():
        here = buckets == bucket
        n = held[here]
        distinct, first, sizes = np.unique(pairs[here], return_index=True, return_counts=True)
        yield bucket, packed(distinct, np.add.reduceat(n, first), sizes), packed(documents[here].astype("<i4"), n.astype("<i4"))


def merged_runs(frames: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (pairs, links) runs on a heap and add up the links of equal pairs."""
    merged = heapq.merge(*(zip(pairs.tolist(), links.tolist()) for pairs, links in frames), key=itemgetter(0))
    summed = [(pair, sum(map(itemgetter(1), same))) for pair, same in groupby(merged, key=itemgetter(0))]
    pairs, links = np.array(summed, "<i8").reshape(-1, 2).T
    return pairs, links


def aligned_rows(rows: int, **columns: Iterable) -> pa.RecordBatch:
    """Rows of the written alignment; columns that are not given are null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) if field.name in columns else pa.nulls(rows, field.type)
                                       for field in ALIGNED], schema=ALIGNED)


def align_documents(documents: DataFrame, folder: str, byte_model: str, piece_model: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every whole text, written to ``folder``.

    ``documents`` has doc_id and text; other columns are ignored. Each text gets a space before it. Texts that
    are null or empty, or that either tokenizer does not give back byte for byte, have no tokens.

    Returns the documents (run, row, doc_id, n_a, n_b, n_links and the token ids in groups as ``a1,a2|b1;a3|b2``)
    and the sorted runs of their links.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens = aligner(byte_model, piece_model)
        run, links, counts = TaskContext.get().partitionId() << 32, [], []

        def runs() -> pa.RecordBatch:
            rows = np.repeat(np.arange(len(counts)), counts)
            found = list(sorted_runs(np.frombuffer(b"".join(links), "<i8"), rows))
            bucket, pairs, members = zip(*found) if found else ((), (), ())
            return aligned_rows(len(found), run=[run] * len(found), bucket=bucket, pairs=pairs, members=members)

        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                groups, new, n_a, n_b = zip(*tokens.align([text or "" for text in part.column("text").to_pylist()]))
                n_links = [len(found) // 8 for found in new]
                yield aligned_rows(len(new), run=[run] * len(new), row=range(len(counts), len(counts) + len(new)),
                                   doc_id=part.column("doc_id").to_pylist(), n_a=n_a, n_b=n_b, n_links=n_links, groups=groups)
                links.extend(new)
                counts.extend(n_links)
                if sum(counts) + len(counts) >= RUN_LINKS:
                    yield runs()
                    run, links, counts = run + 1, [], []
        yield runs()

    table = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_SCHEMA), folder, "aligned")
    return (table.where("bucket IS NULL").drop("bucket", "pairs", "members"),
            table.where("bucket IS NOT NULL").select("run", "bucket", "pairs", "members"))


def count_pairs(runs: DataFrame, folder: str) -> DataFrame:
    """Count each linked pair over all runs: one row per bucket with its pairs, their links and whether no pair
    with the same B token has more.

    At most ``MERGED_RUNS`` runs or so are merged in a task, and the results again until a bucket has one. A result never
    outgrows the vocabularies: linked tokens end alike, so one is the end of the other, and there are no more
    pairs than the vocabularies' tokens have bytes.
    """

    def merge(batch: pd.DataFrame) -> pd.DataFrame:
        pairs, links = merged_runs([tuple(unpacked(frame, 3, "<i8")[:2]) for frame in batch["pairs"]])
        first = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(links, first), np.diff(first, append=len(pairs)))
        return pd.DataFrame({"bucket": batch["bucket"].iloc[:1], "pairs": [packed(pairs, links, (links == highest).astype("<i8"))]})

    current, step = runs.select("bucket", "pairs"), 0
    while True:
        most = current.groupBy("bucket").count().agg(F.max("count")).first()[0] or 1
        share = F.pmod(F.xxhash64("pairs"), F.lit(-(-most // MERGED_RUNS)))
        merged = current.withColumn("share", share).groupBy("bucket", "share").applyInPandas(merge, "bucket int, pairs binary")
        current, step = stored(merged, folder, f"merged-{step}"), step + 1
        if most <= MERGED_RUNS:
            return current


def document_shares(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Read the runs once more for each document's links whose pair is its B token's most frequent (n_best) and
    the sum of its links' counts (count_sum), by run and row."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, pairs, members, counted in zip(*(column.to_pylist() for column in batch.columns)):
                (pairs, _, sizes), (rows, links) = unpacked(pairs, 3, "<i8"), unpacked(members, 2, "<i4")
                every, count, best = unpacked(counted, 3, "<i8")
                at = np.repeat(np.searchsorted(every, pairs), sizes)
                n_best, count_sum = np.zeros((2, int(rows.max()) + 1), np.int64)
                np.add.at(n_best, rows, links * best[at])
                np.add.at(count_sum, rows, links * count[at])
                held = np.unique(rows)
                yield pa.RecordBatch.from_pydict({"run": pa.array([run] * len(held), pa.int64()), "row": held,
                                                  "n_best": n_best[held], "count_sum": count_sum[held]})

    # one row per bucket, of a size that the vocabularies bound
    counted = runs.join(F.broadcast(counts.select("bucket", F.col("pairs").alias("counted"))), "bucket")
    return (counted.select("run", "pairs", "members", "counted").mapInArrow(shares, "run long, row int, n_best long, count_sum long")
            .groupBy("run", "row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens of all documents by a byte-level tokenizer (A) and a piece model (B).

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best, count_sum and groups_sha256, the digest of the groups
    of token ids ('' without tokens).
    """
    folder = run_folder(spark, "alignment")
    byte_model, piece_model = os.path.join(os.path.dirname(model_path()), BYTE_MODEL_FILE), model_path()
    documents, runs = align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, byte_model, piece_model)
    shares = document_shares(runs, count_pairs(runs, folder))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (documents.withColumn("groups_sha256", digest).drop("groups").join(shares, ["run", "row"], "left")
            .select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
