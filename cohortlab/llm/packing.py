"""Packing of tokenised documents into fixed-length sequences, with a proof of how few are possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import run_folder, stored
from cohortlab.llm.tokens import document_ids, tokenizer_path

SEQUENCE_TOKENS = 4096
#: Pieces that one task packs.
POOL_PIECES = 50_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode whole texts and cut those longer than ``capacity``: doc_id, piece, start, length, ids_crc32.

    A null or empty text is its end id alone; repeated documents give repeated pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, start // capacity, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc_id, every in zip(batch.column(0).to_pylist(), document_ids(batch.column(1), tokenizer))
                    for start in range(0, len(every), capacity) for ids in [every[start:start + capacity]]]
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    The largest total over a family of dual feasible functions: for each threshold up to half the capacity,
    pieces too long to share a sequence with one of that length count as whole sequences, shorter ones as
    nothing and the rest by their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    whole = number[capacity] - number[capacity - t]
    between = total[capacity - t] - total[t - 1]
    return int(max(-(-total[capacity] // capacity), (whole + -(-between // capacity)).max()))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, longest first into the fullest sequence with room, and each one's free room."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []  # rooms: bit r is set when a sequence has room for exactly r more
    for k, length in zip(order.tolist(), lengths[order].tolist()):
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            chosen, room = len(free), capacity
            free.append(capacity)
        sequence[k], offset[k] = chosen, capacity - room
        free[chosen] = left = room - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def pack_pieces(pieces: DataFrame, folder: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces (columns of ``token_pieces``, length 1 to ``capacity``) into as few sequences as it can.

    Pieces are dealt at random into pools that a task can pack by best-fit decreasing. A pool whose number of
    sequences equals its lower bound is settled, as is every full sequence. What is left of the other pools is
    exchanged among them and packed anew, until a round saves no sequence. Adds sequence_id and offset;
    repeated pieces are all packed, no pieces give an empty result.
    """
    schema = f"{PIECE_SCHEMA}, sequence_id long, offset long, settled boolean"

    def packer(round_number: int):
        def pack(pool: pd.DataFrame) -> pd.DataFrame:
            lengths = pool["length"].to_numpy()
            sequence, offset, free = best_fit_decreasing(lengths, capacity)
            certified = len(free) == fewest_sequences(lengths, capacity)
            first = (round_number << 52) | (int(pool["pool"].iloc[0]) << 24)
            return pool.drop(columns="pool").assign(sequence_id=first + sequence, offset=offset,
                                                    settled=certified | (free[sequence] == 0))
        return pack

    todo, finished, before, round_number = pieces, [], None, 0
    while True:
        pools = -(-todo.count() // POOL_PIECES) or 1
        pool = F.pmod(F.xxhash64(F.lit(round_number), "doc_id", "piece", F.monotonically_increasing_id()), F.lit(pools))
        packed = stored(todo.withColumn("pool", pool).groupBy("pool").applyInPandas(packer(round_number), schema),
                        folder, f"round-{round_number}")
        used = packed.where("offset = 0").agg(F.count(F.lit(1)), F.count_if(~F.col("settled"))).first()
        if before is not None and used[0] >= before[1]:
            finished.append(before[0])
            break
        finished.append(packed.where("settled"))
        left = packed.where("NOT settled")
        if not used[1] or pools == 1:
            finished.append(left)
            break
        before, todo, round_number = (left, used[1]), left.select(*pieces.columns), round_number + 1
    result = finished[0]
    for part in finished[1:]:
        result = result.union(part)
    return result.drop("settled")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, a row per piece of a document."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise documents (doc_id, text; other columns ignored) and pack them into sequences."""
    folder = run_folder(documents.sparkSession, "packing")
    pieces = stored(token_pieces(documents, tokenizer or tokenizer_path()), folder, "pieces")
    return pack_pieces(pieces, folder)
