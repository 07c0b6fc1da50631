"""Token ids of whole texts by a public tokenizer file, and binary files of them with a seek table."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab.llm.common import run_folder, stored

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Words whose ids a worker remembers before it forgets those that the next texts do not use.
REMEMBERED_WORDS = 250_000

#: One entry of a file's seek table: the document, its number of ids, its frame's compressed size and the ids' CRC-32.
ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("size", "<u4"), ("crc32", "<u4")])
#: A zstandard skippable frame: its magic number and size come first, the number of entries last.
SKIPPABLE = 0x184D2A50


class Encoder:
    """Encodes texts as ``tokenizers`` does with ``add_special_tokens=False``.

    For lower-casing tokenizers that drop white space and split words from punctuation: no token then spans
    such a border, so a text's ids are those of its parts. Each batch's distinct parts are looked up once,
    and new ones encoded many at a time, with a control character between them that no other part holds.
    """

    SEPARATOR = "\x1c"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        (self._separator_id,) = self._tokenizer.encode(self.SEPARATOR, add_special_tokens=False).ids
        self._known: dict[str, bytes] = {"": b""}

    def _learn(self, parts: list[str]) -> None:
        plain = [part for part in parts if self.SEPARATOR not in part]
        groups = [plain[k:k + 200] for k in range(0, len(plain), 200)]
        joined = [f" {self.SEPARATOR} ".join([*group, ""]) for group in groups]
        for group, encoded in zip(groups, self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            raw, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self._separator_id)).tolist()
            self._known.update(zip(group, (raw[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends))))
        for part in parts:
            if self.SEPARATOR in part:
                self._known[part] = np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None], end_id: int) -> Iterator[np.ndarray]:
        """Ids of each text, with ``end_id`` appended; a null text has the end id alone."""
        spaced = pc.replace_substring_regex(pc.ascii_lower(pa.array([text or "" for text in texts], pa.large_string())),
                                            r"([a-z0-9])([.,!?;:])", r"\1 \2")
        lists = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {part: self._known[part] for part in distinct if part in self._known}
        known = self._known
        self._learn([part for part in distinct if part not in known])
        encoded = [known[part] for part in distinct]

        # lay the ids of all words of the batch out one after another
        flat = np.frombuffer(b"".join(encoded), "<u4")
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.cumsum(sizes) - sizes
        which = words.indices.to_numpy(zero_copy_only=False)
        taken = sizes[which]
        ends = np.cumsum(taken)
        ids = flat[np.repeat(starts[which] - (ends - taken), taken) + np.arange(taken.sum())]
        borders = np.concatenate([[0], ends])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            yield np.append(ids[start:end], np.uint32(end_id))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return Encoder(path)


def document_ids(texts: pa.Array, path: str, end_id: int = END_ID) -> Iterator[np.ndarray]:
    """Ids of each whole text with ``end_id`` appended; a null text gives the end id alone."""
    for k in range(0, len(texts), 1000):
        yield from encoder(path).encode(texts[k:k + 1000].to_pylist(), end_id)


def _file(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_token_file(uri: str, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write (doc_id, ids) as one zstandard frame per document and a trailing seek table.

    The whole file is a valid zstandard stream of little-endian unsigned 32-bit ids: the table stands in a
    skippable frame. The file gets its name only when complete, so a repeated task leaves one whole file.
    Returns the number of documents and of ids.
    """
    system, path = _file(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    part, entries, compressor = f"{path}.{os.getpid()}.{os.urandom(4).hex()}.part", [], zstandard.ZstdCompressor(level=3)
    with system.open_output_stream(part) as out:
        for doc_id, ids in documents:
            raw = ids.astype("<u4", copy=False).tobytes()
            frame = compressor.compress(raw)
            out.write(frame)
            entries.append((doc_id, len(ids), len(frame), zlib.crc32(raw)))
        table = np.array(entries, ENTRY)
        body = table.tobytes() + struct.pack("<I", len(table))
        out.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
    system.move(part, path)
    return len(table), int(table["n_tokens"].sum(dtype=np.int64))


class TokenFile:
    """Reads single documents of a file made by ``write_token_file``."""

    def __init__(self, uri: str):
        system, path = _file(uri)
        self._in = system.open_input_file(path)
        end = self._in.size()
        (count,) = struct.unpack("<I", self._in.read_at(4, end - 4))
        size = count * ENTRY.itemsize
        if struct.unpack("<II", self._in.read_at(8, end - 12 - size)) != (SKIPPABLE, size + 4):
            raise ValueError(f"{uri} has no seek table at its end")
        self.table = np.frombuffer(self._in.read_at(size, end - 4 - size), ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self.table["size"], dtype=np.int64)])
        self._decompressor = zstandard.ZstdDecompressor()

    def ids(self, n: int) -> np.ndarray:
        """Ids of the file's n-th document; only its frame is read. Raises ValueError if they are damaged."""
        entry = self.table[n]
        raw = self._decompressor.decompress(self._in.read_at(int(entry["size"]), int(self._starts[n])))
        if zlib.crc32(raw) != entry["crc32"] or len(raw) != 4 * entry["n_tokens"]:
            raise ValueError(f"document {entry['doc_id']} is damaged")
        return np.frombuffer(raw, "<u4")

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._in.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, parts: int | None = None) -> DataFrame:
    """Encode every whole text and write the ids in ascending doc_id order, one file per range of doc_id.

    ``documents`` has doc_id (long) and text; other columns are ignored. A null or empty text is written as
    its end id alone; repeated doc_ids are all written, in the order of their texts. Returns the manifest:
    file, part, n_documents and n_tokens, a row per file with documents.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        rows = (row for batch in batches
                for row in zip(batch.column(0).to_pylist(), document_ids(batch.column(1), tokenizer)))
        first = next(rows, None)
        if first is not None:
            uri = f"{folder}/part-{part:06d}.ids.zst"
            n, tokens = write_token_file(uri, (row for chunk in ([first], rows) for row in chunk))
            yield pa.RecordBatch.from_pydict({"file": [uri], "part": [part], "n_documents": [n], "n_tokens": [tokens]})

    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id", F.xxhash64("text"))
              .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return stored(ranged.mapInArrow(write, "file string, part long, n_documents long, n_tokens long"), folder, "manifest")


def read_token_index(manifest: DataFrame) -> DataFrame:
    """Read every document of the files back, a file per task: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, over all files; the running sum over files needs a
    row per file only.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, first in zip(*(c.to_pylist() for c in batch.columns)):
                with TokenFile(uri) as stored_ids:
                    table = stored_ids.table
                    crcs = [zlib.crc32(stored_ids.ids(n).tobytes()) for n in range(len(table))]
                    counts = table["n_tokens"].astype("i8")
                    yield pa.RecordBatch.from_pydict({"doc_id": table["doc_id"].copy(), "start": first + np.cumsum(counts) - counts,
                                                      "n_tokens": counts, "ids_crc32": pa.array(crcs, pa.int64())})

    spread = files.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to token files and read them back: doc_id, start, n_tokens, ids_crc32."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_index(write_token_files(documents, run_folder(spark, "token-files"), tokenizer_path()))
