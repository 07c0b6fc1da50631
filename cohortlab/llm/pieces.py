"""SentencePiece encoding and decoding of whole texts through a table of distinct marked words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.chunks import ChunkTable, text_slices

MODEL_FILE = "piece_bpe_32k.model"
#: The character that stands for a space in pieces.
MARKER = "▁"
#: Borders of marked words: before a marker or space that follows any other character.
MARKED_WORDS = f"(?<=[^ {MARKER}])(?=[ {MARKER}])"


class PieceEncoder:
    """Encodes texts exactly as ``SentencePieceProcessor.encode`` does, without begin and end ids.

    In a BPE model whose pieces hold markers only at their start, no merge spans the border before a marked
    word, so a text's ids are those of its marked words one after another. Each distinct word is segmented
    once per worker and its ids are joined back by position. Models that normalise texts, drop white space or
    have pieces across markers get whole texts instead.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.pieces = SentencePieceProcessor(model_file=path)
        spec = ModelProto.FromString(self.pieces.serialized_model_proto())
        normal, crossing = spec.normalizer_spec, re.compile(f"[^{MARKER}]{MARKER}")
        self.by_word = (spec.trainer_spec.model_type == spec.trainer_spec.BPE and normal.add_dummy_prefix
                        and not (normal.precompiled_charsmap or normal.remove_extra_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix)
                        and not any(crossing.search(piece.piece) for piece in spec.pieces))
        self._words = ChunkTable(MARKED_WORDS, self._segment)

    def _segment(self, words: list[str]) -> Iterator[bytes]:
        # encoding puts a marker before a text, which stands for the one that each word starts with
        found = self.pieces.encode([word[1:] for word in words], num_threads=1)
        for word, ids in zip(words, found):
            if len(word) == 1:  # a marker alone, as after a trailing space
                ids = self.pieces.encode("a ")[len(self.pieces.encode("a")):]
            yield array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text; an empty text has none."""
        if not self.by_word:
            return [np.array(ids, "<i4") for ids in self.pieces.encode(texts, num_threads=1)]
        entries = self._words.entries([f" {text}" for text in texts])
        return [np.frombuffer(b"".join(words) if text else b"", "<i4") for text, words in zip(texts, entries)]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def model_path(folder: str | None = None) -> str:
    """The piece model's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Encode every whole text: doc_id (long) and piece_ids (array of int), a row per row of ``documents``.

    ``documents`` has doc_id and text; other columns are ignored. Null and empty texts have no ids; repeated
    rows and null doc_ids stay as they are, and an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = piece_encoder(model).encode([text or "" for text in part.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype("i4")
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "piece_ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Replace the column piece_ids by the text that its ids decode to, in a last column ``decoded``.

    Null ids decode to null; other columns stay.
    """
    kept = [column for column in encoded.columns if column not in ("piece_ids", "decoded")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(model).pieces
        for batch in batches:
            # one text's ids at a time, as they take much memory
            texts = [None if not ids.is_valid else pieces.decode(ids.values.to_numpy().tolist()) if len(ids) else ""
                     for ids in batch.column("piece_ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(texts, pa.string())], [*kept, "decoded"])

    schema = encoded.select(*kept, F.lit(None).cast("string").alias("decoded")).schema
    return encoded.select(*kept, "piece_ids").mapInArrow(decode, schema)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the decimal ids joined by commas and of the decoded text in UTF-8.
    """
    encoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path())
    counted = encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                             F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"), "piece_ids")
    return decode_pieces(counted, model_path()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
