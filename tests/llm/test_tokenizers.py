"""Piece encoding and token alignment against the tokenizer libraries on whole texts. All texts are made up."""

import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlab.llm import alignment, pieces
from cohortlab.llm.chunks import ChunkTable
from cohortlab.llm.common import run_folder

MARKS = [" ", " ", "  ", "   ", "\n", "\t", "\n\n ", "▁", "▁▁", " ", "　", "\x1c", "\x85", "​", "\x00", "<s>", "</s>", "<0x41>",
         "<|endoftext|>", "'s", "it's", "é", "é", "ß", "漢字", "🙂", "a", "river", "stone", "12", "2024", ".", ",", "--", "ünder", "THE"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    mixed = ["".join(pick.choice(MARKS) for _ in range(pick.randrange(1, 30))) for _ in range(1500)]
    plain = ["the river and the stone, the quiet harbour"] * 3 + ["x" * 20_000, "word " * 5_000]
    return [None, "", " ", "  ", "▁", "a ", " a", "a\n", "\n", *plain, *mixed]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [*enumerate(texts), (None, "a row without id"), (3, " ")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("piece_ids", F.lit("clash")).withColumn("groups", F.lit(1)).repartition(5)


def test_piece_ids_and_decoded_texts_equal_the_library(documents, texts):
    model = pieces.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert pieces.piece_encoder(model).by_word
    encoded = pieces.encode_pieces(documents, model)
    got = Counter((r.doc_id, tuple(r.piece_ids), r.decoded)
                  for r in pieces.decode_pieces(encoded.withColumn("again", F.col("piece_ids")), model)
                  .select("doc_id", F.col("again").alias("piece_ids"), "decoded").collect())
    rows = [*enumerate(texts), (None, "a row without id"), (3, " ")]
    ids = [library.encode(text or "") for _, text in rows]
    assert got == Counter((doc_id, tuple(found), library.decode(found) if found else "") for (doc_id, _), found in zip(rows, ids))
    assert pieces.encode_pieces(documents.limit(0), model).count() == 0


def test_models_with_other_rules_get_whole_texts(monkeypatch):
    encoder = pieces.PieceEncoder(pieces.model_path())
    by_word = encoder.encode(["two  words ", ""])
    encoder.by_word = False
    assert [ids.tolist() for ids in encoder.encode(["two  words ", ""])] == [ids.tolist() for ids in by_word]


def test_piece_digests_of_a_folder(spark, tmp_path):
    spark.createDataFrame([(1, "a river"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, pieces.piece_digests(spark, str(tmp_path)).collect())) == [
        (1, len(library.encode("a river")), digest(",".join(map(str, library.encode("a river")))), digest("a river")), (2, 0, digest(""), digest(""))]


def brute_force(texts):
    """Groups and links of whole texts, encoded one at a time."""
    a_model = Tokenizer.from_file(os.path.join(os.path.dirname(pieces.model_path()), alignment.BYTE_MODEL_FILE))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    symbols, names = alignment.byte_symbols(), {n: token for token, n in a_model.get_vocab().items()}
    for text in texts:
        raw = f" {text}".encode()
        a, b = a_model.encode(f" {text or ''}", add_special_tokens=False).ids, b_model.encode(text or "")
        a_bytes = [bytes(symbols[c] for c in names[n]) for n in a]
        b_bytes = [bytes([int(b_model.id_to_piece(n)[3:5], 16)]) if b_model.is_byte(n) else b_model.id_to_piece(n).replace("▁", " ").encode() for n in b]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            yield 0, 0, [], []
            continue
        a_ends, b_ends = [list(itertools.accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
        shared = sorted({*a_ends} & {*b_ends})
        groups = [([n for n, e in zip(a, a_ends) if low < e <= high], [n for n, e in zip(b, b_ends) if low < e <= high])
                  for low, high in zip([0, *shared], shared)]
        yield len(a), len(b), groups, [(m, n) for m, e in zip(a, a_ends) for n, f in zip(b, b_ends) if e == f] if len(raw) < 3000 else [
            (side_a[-1], side_b[-1]) for side_a, side_b in groups]


@pytest.mark.parametrize("run_links", [alignment.RUN_LINKS, 500])
def test_alignment_equals_brute_force(spark, texts, monkeypatch, run_links):
    monkeypatch.setattr(alignment, "RUN_LINKS", run_links)  # pickled along with the task
    monkeypatch.setattr(alignment, "MERGED_RUNS", 3)
    byte_model, piece_model = os.path.join(os.path.dirname(pieces.model_path()), alignment.BYTE_MODEL_FILE), pieces.model_path()
    docs = spark.createDataFrame([*enumerate(texts), (3, " ")], "doc_id long, text string").withColumn("run", F.lit("clash")).repartition(20)
    folder = run_folder(spark, "t")
    documents, runs = alignment.align_documents(docs, folder, byte_model, piece_model)
    shares = alignment.document_shares(runs, alignment.count_pairs(runs, folder))
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_links, r.groups, r.n_best or 0, r.count_sum or 0)
                  for r in documents.join(shares, ["run", "row"], "left").collect())

    every = list(brute_force([*texts, " "]))
    counts = Counter(link for _, _, _, links in every for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = Counter()
    for doc_id, (n_a, n_b, groups, links) in zip([*range(len(texts)), 3], every):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want[doc_id, n_a, n_b, len(links), text, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)] += 1
    assert got == want


def test_alignment_of_tables_without_tokens(spark, tmp_path):
    for name, rows in {"empty": [], "blank": [(1, None), (2, "")]}.items():
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert sorted(map(tuple, alignment.aligned_documents(spark, f"{tmp_path}/{name}").collect())) == [(k, 0, 0, 0, 0, 0, 0, "") for k, _ in rows]


def test_chunks_beyond_the_remembered_characters_are_forgotten():
    table = ChunkTable(r"(?<=\w)(?= )", lambda chunks: [chunk.upper() for chunk in chunks], remembered=50)
    for k in range(40):
        text = f"word{k} word{k + 1} common"
        assert "".join(next(iter(table.entries([text])))) == text.upper()
        assert sum(map(len, table._known)) <= 50 + len(text)
