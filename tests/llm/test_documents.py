"""Operators on documents, each against a brute-force version or an exact round trip. All texts are made up."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlab.llm import languages, line_templates, mixing, near_duplicates, packing, tokens
from cohortlab.llm.common import run_folder

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = ["river", "stone", "cloud", "amber", "quiet", "lantern", "harbour", "meadow", "copper", "winter", "thread", "echo"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


def edited(text: str, places: list[int]) -> str:
    words = text.split(" ")
    for k in places:
        words[k] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 300)
    texts = [None, "", "  \n\t", "one two", "One TWO", "one two three", base, base, base.upper(), edited(base, [10]), edited(base, [10, 100, 200]),
             edited(base, list(range(0, 300, 9))), prose(2, 8), prose(2, 8) + " more", prose(3, 20_000), "x" * 100_000, "é ü ß <|endoftext|> it's"]
    return [(k, t, "en", ["a", None, "b"][k % 3]) for k, t in enumerate(texts)]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, rows, percent):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("component_id", F.lit("clash"))
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, run_folder(spark, "t"), percent).collect()}
    sets, root = {k: shingles(t) for k, t, *_ in rows}, {k: k for k, *_ in rows}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {k: (len(s), root[k], root[k] == k) for k, s in sets.items()} == {
        k: (r.n_shingles, r.component_id, r.kept) for k, r in got.items()}
    assert near_duplicates.near_duplicate_groups(docs.limit(0), run_folder(spark, "t")).count() == 0


def test_large_candidate_groups_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TASK_DOCUMENTS", 6)
    base = prose(5, 400)
    docs = spark.createDataFrame([(k, edited(base, [k * 7])) for k in range(40)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, run_folder(spark, "t"))
    assert {r.component_id for r in got.collect()} == {0}


def test_shingle_sets_of_many_texts_hash_each_word_once(rows, monkeypatch):
    texts = [t for _, t, *_ in rows] + ["", " a b\x0bc\td ", "a b c d e", None, "a b c d e a b c d e a"]
    hashed, digest = [], near_duplicates.xxh64_intdigest
    monkeypatch.setattr(near_duplicates, "xxh64_intdigest", lambda word: hashed.append(word) or digest(word))
    values, sizes = near_duplicates.shingle_sets(pa.array(texts))
    assert len(hashed) == len(set(hashed))
    assert sizes.tolist() == [len(shingles(t)) for t in texts]
    alone = [near_duplicates.shingle_sets(pa.array([t], pa.string()))[0] for t in texts]
    assert values.tolist() == np.concatenate(alone).tolist()
    some = [s for s in alone if len(s)]
    assert (near_duplicates.sketch(np.concatenate(some), np.array([len(s) for s in some])) == [near_duplicates.sketch(s) for s in some]).all()


def test_sketches_do_not_depend_on_slices(rows, monkeypatch):
    batch = pa.RecordBatch.from_pydict({"doc_id": [k for k, *_ in rows], "text": [t for _, t, *_ in rows]})
    whole = pa.Table.from_batches(near_duplicates._sketches(iter([batch])))
    monkeypatch.setattr(near_duplicates, "SLICE_BYTES", 1000)
    assert len(list(near_duplicates.text_slices(batch))) > 5
    assert pa.Table.from_batches(near_duplicates._sketches(iter([batch]))).to_pylist() == whole.to_pylist()


def test_sketch_estimates_similarity():
    pick = np.random.default_rng(1)
    shared, own = np.unique(pick.integers(0, 2**64, 900, np.uint64)), pick.integers(0, 2**64, (2, 50), np.uint64)
    a, b = (np.unique(np.append(shared, o)) for o in own)
    estimate = near_duplicates.estimated_similarity(*map(near_duplicates.sketch, (a, b)), np.array([len(a)]), np.array([len(b)]))
    assert abs(estimate[0] - 0.9) < 0.12


def test_full_sketches_use_every_bucket():
    registers = near_duplicates.sketch(np.unique(np.random.default_rng(2).integers(0, 2**64, 5000, np.uint64)))
    assert len(set(registers.tolist())) > 0.95 * near_duplicates.REGISTERS


def test_token_files_give_back_the_tokenizers_ids(spark, rows):
    path = tokens.tokenizer_path()
    exact = Tokenizer.from_file(path)
    manifest = tokens.write_token_files(spark.createDataFrame(rows, SCHEMA), run_folder(spark, "t"), path, parts=3)
    index = sorted(tokens.read_token_index(manifest).collect(), key=lambda r: r.doc_id)
    want = [exact.encode(t or "", add_special_tokens=False).ids + [1] for _, t, *_ in rows]
    assert [r.n_tokens for r in index] == list(map(len, want))
    assert [r.start for r in index] == [sum(map(len, want[:k])) for k in range(len(want))]
    found = {}
    for r in manifest.collect():
        with tokens.TokenFile(r.file) as f:
            found |= {int(entry["doc_id"]): f.ids(n).tolist() for n, entry in enumerate(f.table)}
    assert [found[k] for k in sorted(found)] == want


def test_damaged_frame_is_noticed(tmp_path):
    path = str(tmp_path / "a.zst")
    tokens.write_token_file(path, iter([(1, np.arange(50, dtype="<u4")), (2, np.arange(9, dtype="<u4"))]))
    raw = bytearray(open(path, "rb").read())
    raw[12] ^= 1
    open(path, "wb").write(raw)
    with tokens.TokenFile(path) as f, pytest.raises(Exception):
        f.ids(0)
    with tokens.TokenFile(path) as f:
        assert f.ids(1).tolist() == list(range(9))


def test_packing_is_gapless_and_near_its_bound(spark, rows, monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 150)
    pick = random.Random(3)
    pieces = [(k, 0, 0, pick.choice([64, 30, 35, 20, 11, 7]), 0) for k in range(1000)]
    packed = packing.pack_pieces(spark.createDataFrame(pieces, packing.PIECE_SCHEMA), run_folder(spark, "t"), 64).toPandas()
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert len(packed) == 1000 and (ordered["offset"] == ends - ordered["length"]).all() and ends.max() <= 64
    bound = packing.fewest_sequences(packed["length"].to_numpy(), 64)
    at_once = len(packing.best_fit_decreasing(packed["length"].to_numpy(), 64)[2])
    assert bound <= packed["sequence_id"].nunique() <= at_once + 7  # one for each pool
    whole = packing.pack_documents(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id for r in whole.collect()} == {k for k, *_ in rows}
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bound_counts_pieces_that_cannot_share():
    assert packing.fewest_sequences(np.array([33, 33, 33]), 64) == 3
    assert packing.fewest_sequences(np.array([32, 32, 1]), 64) == 2


def test_mix_meets_targets_and_reruns_agree(spark):
    docs = spark.createDataFrame([(k, prose(k, 20 + k % 90), "en", ["a", "b", "c", None][min(k % 9, 3)]) for k in range(600)]
                                 + [(900, None, None, "empty"), (901, " ", None, "a")], SCHEMA)
    first, second = (mixing.words_taken(docs, run_folder(spark, "t")).toPandas().sort_values("doc_id", ignore_index=True) for _ in "ab")
    assert first.equals(second) and (first["taken"] <= 2 * first["size"]).all()
    by = first.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert (by["taken"] - by["target"]).abs().max() <= 1 and (by["size"] == by["source_size"]).all()
    assert by["target"].sum() == pytest.approx(1.5 * first["size"].sum())
    assert (by["target"] <= 2 * by["size"]).all()


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Please read page 12 of the made-up notice before you go on"
    docs = [(1, f"alpha one\n{notice}\nalpha two"), (2, f"{notice.replace('12', '99')}\nbeta"), (3, f"gamma\ngamma two\n{notice}\n"),
            (4, "same\ncopy"), (5, "same\ncopy"), (6, None), (7, ""), (8, "\n\n")]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(docs, "doc_id long, text string"), run_folder(spark, "t"), open_texts=2).collect()}
    assert got == {1: (docs[0][1], 0), 2: ("beta", 1), 3: ("gamma\ngamma two\n", 1), 4: ("same\ncopy", 0), 5: ("same\ncopy", 0),
                   6: (None, 0), 7: ("", 0), 8: ("\n\n", 0)}


def without_recurring_lines(spark, texts, short_texts=2, open_texts=2):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_templates.drop_recurring_lines(docs, run_folder(spark, "t"), short_texts, open_texts).collect()
    return [r.text for r in sorted(got, key=lambda r: r.doc_id)]


def test_rows_of_data_are_no_templates(spark):
    # made-up tables: all rows differ, though many only in their numbers
    texts = ["intro\n2024-01-05,open,late\n17 23 42\n| 5 | Berlin | 8 |\n1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16",
             "2024-01-06,open,late\n2024-02-07,shut,soon\n18 24 43\nother\nwords\n| 6 | Berlin | 9 |\n1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 17"]
    assert without_recurring_lines(spark, texts) == texts
    assert without_recurring_lines(spark, ["Read by 987 people so far\na", "b\nRead by 1,234 people so far\nc"]) == ["Read by 987 people so far\na", "b\nc"]


def test_notices_at_the_same_place_go_and_copies_stay(spark):
    pages = [f"The made-up header\n{body}\nThe made-up footer" for body in ("alpha", "beta", "gamma")]
    assert without_recurring_lines(spark, pages) == [pages[0], "beta", "gamma"]
    twice = "one line\nvisit 5 of our shops\nvisit 6 of our shops"
    assert without_recurring_lines(spark, [twice, twice, "single line of text", "single line of text"]) == [twice, twice] + ["single line of text"] * 2


def test_lines_meet_despite_one_word_or_their_blanks(spark):
    share = "Share this article about {} with your friends today"
    assert without_recurring_lines(spark, [share.format("gardening") + "\na", "b\n" + share.format("cooking")])[1] == "b"
    long = "we thank all of our {} readers for the many kind letters that they sent to us {} year"
    assert without_recurring_lines(spark, [long.format("new", "this") + "\na", "b\n" + long.format("old", "last")])[1] == "b"
    assert without_recurring_lines(spark, ["made up  notice\na", "b\nmade\tup notice \r"])[1] == "b"


def test_facts_code_and_short_lines_stay(spark):
    # made-up texts: sentences of one form with different facts, source code, and answers that any text may hold
    facts = ["He moved to Oslo in June for love\nYes.\na", "b\nYes.\nHe moved to Rome in May for work", "The bridge is 120 metres long\nc", "d\nThe bridge is 95 metres long"]
    code = [f"import os\n\ndef {name}(path):\n    if os.path.exists(path):\n        return open(path)\n" for name in ("first", "second")]
    braces = ["void a() {\n  go();\n}", "void b() {\n  go();\n  stop();\n}"]
    rules = ["one\n-----\n}", "two\n-----\n}\nthree"]
    texts = facts + code + braces + rules
    assert without_recurring_lines(spark, texts, line_templates.SHORT_TEXTS, line_templates.OPEN_TEXTS) == texts


def test_templates_and_short_lines_count_from_their_numbers_of_texts_on(spark):
    pages = lambda n: [f"{WORDS[k]} stands alone\nRead by {k} other people since last {WORDS[k % 12]}\nLog in here" for k in range(n)]
    notice = "\nThe whole of this made-up notice recurs"
    for n, stays in ((5, True), (6, False)):
        got = without_recurring_lines(spark, [page + notice for page in pages(n)], 6, 6)
        assert got == [pages(n)[0] + notice] + [page if stays else page.split("\n")[0] for page in pages(n)[1:]]


def test_many_recurring_lines_of_an_empty_and_a_long_document(spark):
    lines = [f"{word} line of a long made-up log" for word in prose(5, 20_000).split(" ")]
    got = without_recurring_lines(spark, ["\n".join(lines), "\n".join(["own words of this text", *lines, "the end of this other text"])])
    assert got[1] == "own words of this text\nthe end of this other text"
    nothing = spark.createDataFrame([], "doc_id long, text string, lines_dropped int, branch string")
    dropped = line_templates.drop_recurring_lines(nothing, run_folder(spark, "t"))
    assert dropped.columns == ["doc_id", "text", "branch", "lines_dropped"] and dropped.count() == 0


def test_texts_stay_in_place_when_languages_are_sampled(spark):
    rows = [(k % 90 if k % 7 else None, f"text {k}", ["en", "de", None][k % 3]) for k in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = languages.learning_sample(labelled, 20)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Exchange" in line]
    assert "BroadcastHashJoin" in plan and len(exchanged) == 2 and "SortMergeJoin" not in plan  # both for the sizes
    assert 0 < sample.count() < 200
    every = languages.learning_sample(labelled, 1000).collect()
    assert sorted(r.text for r in every) == sorted(text for _, text, lang in rows if lang)


def test_languages_on_held_out_documents(spark, data_root):
    got = languages.document_languages(spark, os.path.join(data_root, "sf0.01"))
    truth = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "lang")
    held = got.join(truth, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count() > 0


def test_mixed_text_gets_spans_and_odd_texts_a_label(spark):
    english, russian = "the cat and the dog sat on the warm stone", "кошка и собака сидели на тёплом камне"
    learned = spark.createDataFrame([(k, t, lang) for k, (t, lang) in enumerate([(english, "en"), (russian, "ru")] * 5)], "doc_id long, text string, lang string")
    model = languages.learn_languages(learned)
    docs = spark.createDataFrame([(1, f"{english} {english} {russian}"), (2, None), (3, "12 !"), (4, "漢字")], "doc_id long, text string")
    got = {r.doc_id: r for r in languages.label_languages(docs, model).collect()}
    assert [(s.start, s.end, s.lang) for s in got[1].spans] == [(0, 20, "en"), (20, 27, "ru")]
    assert [got[k].lang_pred for k in (2, 3)] == ["und", "und"] and got[4].lang_pred in ("en", "ru")
    unlearned = languages.label_languages(docs, languages.learn_languages(learned.limit(0)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_encoder_survives_odd_texts():
    path = tokens.tokenizer_path()
    texts = ["a b  c\td\x1ce f <|endoftext|> g<|endoftext|>h", "ΑΣ ΣΑΣ. é", "it's 'S we'LL,..", "", None, " \n　x\x85y"]
    exact = Tokenizer.from_file(path)
    assert [ids.tolist() for ids in tokens.document_ids(pa.array(texts), path)] == [
        exact.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_labels_of_many_texts_equal_the_best_path_of_each():
    random = np.random.default_rng(3)
    texts = [-random.gamma(0.5, 8, (n, 3)).astype(np.float32) for n in (1, 2, 5, 5, 7)]
    for scores, path in zip(texts, languages.label_words(texts, 6.0)):
        def value(languages):
            languages = np.array(languages)
            return scores[np.arange(len(scores)), languages].sum(dtype=float) - 6.0 * np.count_nonzero(np.diff(languages))
        best = max(map(value, itertools.product(range(3), repeat=len(scores))))
        assert np.isclose(value(path), best)
        if (one := languages.single_language(scores, 6.0)) >= 0:
            assert np.isclose(value([one] * len(scores)), best)
    assert languages.label_words([]) == []
