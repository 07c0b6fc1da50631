"""Vector searches, URL rules and chat formatting against brute force and exact round trips. All rows are made up."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import chat, nearest, url_rules, vector_duplicates
from cohortlab.llm.common import run_folder
from cohortlab.llm.vectors import sample_matrix

VECTORS = "vec_id long, embedding array<float>, label string"


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.default_rng(4)
    x = pick.normal(size=(600, 16))
    x[50:90] = x[50] + 0.03 * pick.normal(size=(40, 16))
    x[100:110] = x[100]
    rows = [(k, v.tolist(), "ab"[k % 2]) for k, v in enumerate(x.astype(np.float32))]
    return rows + [(700, None, "a"), (701, [0.0] * 16, "a"), (702, [float("nan")] * 16, "a"), (703, [1.0], "a"), (704, rows[100][1], None)]


def test_nearest_neighbours_recall_and_scores(spark, vectors):
    table = spark.createDataFrame(vectors, VECTORS)
    got = nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), run_folder(spark, "t")).toPandas()
    usable = {k: np.array(v, float) for k, v, _ in vectors if k < 600 or k == 704}
    hits = total = 0
    for query, found in got.groupby("query_id"):
        apart = {k: float(np.sqrt(((v - usable[query]) ** 2).sum())) for k, v in usable.items() if k != query}
        best = sorted(apart, key=lambda k: (apart[k], k))[:10]
        hits, total = hits + len(set(best) & set(found["vec_id"])), total + len(best)
        assert found.sort_values("rank")["score"].tolist() == sorted(apart[k] for k in found["vec_id"])
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * total
    assert nearest.nearest_neighbours(table.limit(0), table, run_folder(spark, "t")).count() == 0


@pytest.mark.parametrize("task_vectors", [4000, 60])
def test_vector_links_equal_brute_force(spark, vectors, monkeypatch, task_vectors):
    monkeypatch.setattr(vector_duplicates, "TASK_VECTORS", task_vectors)
    got = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(vectors, VECTORS), run_folder(spark, "t")).collect()
    x = np.array([v for k, v, _ in vectors[:600]], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.98) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2)
    root = np.arange(600)
    for _ in range(20):
        root = np.where(linked, root[None], 600).min(1)
    want = {k: (int(linked[k].sum()) - 1, int(root[k])) for k in range(600)} | {k: (0, k) for k in range(700, 705)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want


def test_shards_are_planned_to_copy_vectors_least(spark):
    x = np.random.default_rng(3).normal(size=(3000, 16))
    x /= np.linalg.norm(x, axis=1)[:, None]
    copies = {}
    for largest in (3_000, 6_000, 100_000, 10_000_000):
        centres, overlap = vector_duplicates.planned_shards(x, largest, 0.98)
        copies[largest] = overlap * vector_duplicates.copies_per_vector(-(-overlap * largest // len(centres)))
    assert copies[3_000] == 1 and copies[6_000] == 2 and copies[100_000] <= 12 and copies[10_000_000] < 1000


def test_sample_is_the_same_with_and_without_a_bound_on_its_hashes(spark):
    table = spark.range(40_000).selectExpr("id AS vec_id", "array(double(id)) AS embedding")
    drawn = F.xxhash64(F.lit("centres"), "vec_id")
    assert sample_matrix(table, "vec_id", 50)[:, 0].tolist() == [r.vec_id for r in table.orderBy(drawn, "vec_id").limit(50).collect()]


def test_links_that_a_single_shard_loses_are_noticed(spark, vectors, monkeypatch):
    search = vector_duplicates._search

    def losing(*args):
        links = search(*args)
        return links if len(args) == 6 else links.select("vec_id", F.lit(0).cast("long").alias("found"), F.col("vec_id").alias("linked"))

    table = spark.createDataFrame(vectors, VECTORS)
    want = sorted(vector_duplicates.near_duplicate_vectors(table, run_folder(spark, "t")).collect())
    monkeypatch.setattr(vector_duplicates, "_search", losing)
    assert sorted(vector_duplicates.near_duplicate_vectors(table, run_folder(spark, "t")).collect()) == want


def test_exact_search_equals_brute_force(spark, vectors):
    table = spark.createDataFrame([(k, "a", 1, v) for k, v, _ in vectors[:100]], "vec_id long, label string, copies long, embedding array<double>")
    x = np.array([v for _, v, _ in vectors[:100]], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = vector_duplicates._search(table, x[:1], 1, 0.98, run_folder(spark, "t"), exact=True)
    assert {r.vec_id: r.found for r in links.collect()} == dict(enumerate(((x @ x.T >= 0.98).sum(1) - 1).tolist()))


def test_url_verdicts_equal_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    assert sorted(map(str, map(tuple, url_rules.judge_pages(spark, folder).collect()))) == sorted(
        map(str, con.execute(url_rules.JUDGE_PAGES_SQL).fetchall()))


def test_nested_rules_and_odd_urls(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/", "allow"), ("a.com", "/x/long/er", "block")],
                                  "host string, path string, verdict string")
    urls = [None, "a.com/x", "http://A.com/x/1?q#f", "http://z.b.a.com/x/long/er", "http://b.a.com/x", "http://nota.com/x", "http://aa.org/", "http://a.com"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r.rule for r in url_rules.judge_urls(pages, rules, default="block").collect()}
    assert got == {0: None, 1: None, 2: "a.com/x", 3: "a.com/x/long/er", 4: "b.a.com/", 5: "com/", 6: None, 7: None}


def test_events_fold_into_final_messages_and_read_back(spark):
    tricky = "\\### Assistant: </turn> <turn user> <\\turn ok"
    log = [(1, 0, 0, "start", "user", "draft"), (1, 0, 1, "edit", None, tricky), (1, 1, 0, "start", "assistant", None),
           (1, 1, 1, "delta", None, "wrong"), (1, 1, 2, "regenerate", None, None), (1, 1, 3, "delta", None, "</tu"),
           (1, 1, 4, "delta", None, "rn>"), (1, 2, 0, "start", "user", "gone"), (1, 2, 1, "delete", None, None), (2, 0, 0, "start", "a>\\b", "")]
    turns = chat.format_conversations(spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string"))
    rows = sorted(turns.collect(), key=lambda r: (r.conv_id, r.position))
    assert [(r.conv_id, *chat.parse_turn(r.formatted)) for r in rows] == [(1, "user", tricky), (1, "assistant", "</turn>"), (2, "a>\\b", "")]
    assert chat.unescape(rows[1].formatted[rows[1].loss_start:rows[1].loss_end]) == "</turn>" and rows[0].loss_start is None
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.transcript_digests(turns).collect()} == {1: (2, 7), 2: (1, 0)}
