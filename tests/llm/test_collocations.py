"""Collocations against a count in plain Python. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import collocations
from cohortlab.llm.common import run_folder

WORDS = ["the", "The", "old", "river", "stone", "quiet", "harbour", "of", "à", "é", "x\x00y", "　", "12", "<b>", "'s"]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    weights = [len(WORDS) - k for k in range(len(WORDS))]
    breaks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "? "]
    texts = ["".join(pick.choices(WORDS, weights)[0] + pick.choice(breaks) for _ in range(pick.randrange(60))) for _ in range(300)]
    texts += [None, "", " \t\n", "...", "the quiet old harbour of stone"] + ["united states of america is far"] * 40 + ["new york " * 500]
    return [(text, [None, "en", "en", "fr", "und"][k % 5]) for k, text in enumerate(texts)]


def brute_force(rows, least, top):
    f, n = {}, Counter()
    for text, lang in rows:
        counts = f.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        dropped = {part for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   for part in [p[i:i + k]] if 100 * a >= 80 * counts[part]}
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        yield from ((lang, rank, p.decode(), -a, l, r, n[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1))


@pytest.mark.parametrize("least, top, counted_bytes", [(30, 2000, collocations.COUNTED_BYTES), (4, 60, 300)])
def test_collocations_equal_brute_force(spark, rows, monkeypatch, least, top, counted_bytes):
    monkeypatch.setattr(collocations, "COUNTED_BYTES", counted_bytes)
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("prefix", F.lit("clash")).withColumn("a", F.lit(1)).repartition(6)
    got = collocations.find_collocations(docs, run_folder(spark, "t"), least=least, top=top).collect()
    want = list(brute_force(rows, least, top))
    assert len(want) > 20 and sorted(map(tuple, got)) == sorted(want)


def test_a_full_filter_changes_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    assert sorted(map(tuple, collocations.find_collocations(docs, run_folder(spark, "t")).collect())) == sorted(brute_force(rows, 30, 2000))


@pytest.mark.parametrize("size", [2, 3])
def test_stripes_are_dealt_by_a_words_share_of_the_corpus(size):
    text = " ".join(f"the w{k} of v{k % 7}" for k in range(400))
    wide, everything = np.sort(collocations.word_hashes("en", ["the", "of"])), np.full(16, 2**64 - 1, np.uint64)
    found = collocations.stripes("en", pa.array([text], pa.large_string()), size, 40, everything, wide, np.array([0.05, 0.05])).to_pylist()
    assert {w: sum(r["first"] == w for r in found) for w in ("the", "of", "w3")} == {"the": 2, "of": 2, "w3": 1}
    counted = Counter()
    for r in found:
        counted.update({f"{r['first']} {rest}": n for rest, n in zip(r["following"].split(","), r["counts"], strict=True)})
    words = text.split()
    assert counted == Counter(" ".join(words[k:k + size]) for k in range(len(words) - size + 1))


def test_collocations_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.find_collocations(docs, run_folder(spark, "t")).count() == 0
