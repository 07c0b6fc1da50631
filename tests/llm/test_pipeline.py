"""Every stage of the corpus pipeline on odd documents with columns named like the stages' own. All texts are made up."""

import random

import pytest

import corpus_pipeline
from cohortlab.llm.common import run_folder, stored

OWN = ["n", "score", "copy", "copies", "lang_pred", "spans", "lines_dropped", "folded", "size", "key", "an odd.name"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{name}` string" for name in OWN)
ENGLISH = "the river and the stone were quiet while we walked along with them to their old harbour in the winter".split()
GERMAN = "der alte Hafen und das Meer waren still als wir mit ihnen durch den Winter zu dem kleinen Haus gingen".split()


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    prose = lambda words: " ".join(pick.choice(words) for _ in range(60))
    texts = [(prose(words), lang) for _ in range(25) for words, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    notice = "Please read the made-up notice of this site before you go on"
    texts += [(None, "en"), ("", None), ("12 34", "en"), (texts[0][0], "en"), (prose(ENGLISH), None), (f"{prose(ENGLISH)}\n{notice}", "en"), (f"{notice}\n{prose(GERMAN)}", "de")]
    return [(k, text, lang, ["a", "b", None][k % 3], len(text or ""), *[f"{name} of {k}" for name in OWN]) for k, (text, lang) in enumerate(texts)]


def test_stages_keep_other_columns(spark, rows):
    docs, folder = spark.createDataFrame(rows, SCHEMA), run_folder(spark, "t")
    gone = {"language": {50, 51, 52}, "lines": set(), "near duplicates": {53}}
    ids = {row[0] for row in rows}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stored(stage(spark, docs, ""), folder, str(number))
        kept = docs.collect()
        assert docs.columns == spark.createDataFrame([], SCHEMA).columns
        assert all(row[own] == f"{own} of {row.doc_id}" for row in kept for own in OWN)
        assert all(row.n_chars == len(row.text) and row.lang for row in kept)
        if name in gone:
            ids -= gone[name]
            assert sorted(row.doc_id for row in kept) == sorted(ids)
    last = {row.doc_id: row.text for row in kept}
    assert all("\n" not in text for doc_id, text in last.items() if doc_id == 56)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {row.doc_id for row in packed} == set(last)


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
