"""Approximate nearest neighbours: cluster lists scanned in column blocks that give up hopeless candidates early."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab.llm.common import run_folder, stored
from cohortlab.llm.vectors import cluster_centres, matrix, sample_matrix, squared_distances, usable_vectors

#: Share of true neighbours, on the sample, that the probed lists must hold.
TARGET_RECALL = 0.97
#: Columns by which partial distances grow, and how sure a test must be to give a candidate up: its error is
#: this many standard deviations of a random projection's length.
COLUMN_BLOCK, CONFIDENCE = 16, 2.1
#: Vectors and queries of one task.
TASK_VECTORS, TASK_QUERIES = 20_000, 2_000


def probes_for(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many lists, nearest first, hold ``recall`` of the k nearest neighbours of sampled queries."""
    queries = sample[:200]
    apart = squared_distances(queries, sample)
    apart[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    nearest = np.argpartition(apart, min(k, len(sample) - 1) - 1, 1)[:, :k]
    rank = squared_distances(queries, centres).argsort(1).argsort(1)
    own_list = squared_distances(sample, centres).argmin(1)
    return int(np.quantile(np.take_along_axis(rank, own_list[nearest], 1), recall, method="higher")) + 1


def scan_list(ids: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, query_id: int, query: np.ndarray,
              rotated_query: np.ndarray, k: int, rows: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest candidates of a list to a query, by (distance, id), without the query's own row.

    Rotation spreads a vector's length evenly over its columns, so the distance over the first d of D columns
    estimates the whole. Candidates whose estimate is surely beyond the k-th best so far are given up before
    the next block of columns is read; the others get their exact distance.
    """
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    width = rotated.shape[1]
    for start in range(0, len(ids), rows):
        alive = start + np.flatnonzero(ids[start:start + rows] != query_id)
        if len(best) == k:
            partial, limit = np.zeros(len(alive)), best[-1] ** 2
            for d in range(0, width, COLUMN_BLOCK):
                end = min(d + COLUMN_BLOCK, width)
                partial += ((rotated[alive, d:end] - rotated_query[d:end]) ** 2).sum(1)
                slack = (1 + CONFIDENCE / np.sqrt(end)) ** 2 if end < width else 1 + 1e-9
                stay = partial * (width / end) <= limit * slack
                alive, partial = alive[stay], partial[stay]
        exact = np.sqrt(((vectors[alive] - query) ** 2).sum(1))
        best_ids, best = np.append(best_ids, ids[alive]), np.append(best, exact)
        order = np.lexsort((best_ids, best))[:k]
        best_ids, best = best_ids[order], best[order]
    return best_ids, best


def nearest_neighbours(table: DataFrame, queries: DataFrame, folder: str, k: int = 10,
                       recall: float = TARGET_RECALL) -> DataFrame:
    """Find for each query row about its k nearest other rows by Euclidean distance.

    Both tables have vec_id (long, unique, not null) and embedding; other columns are ignored, and unusable vectors (null,
    zero, with null or non-finite numbers, or of another length than most) take no part. Cluster centres are fitted on a
    bounded sample; all rows are indexed. The sample also tells how many lists a query must probe to reach
    ``recall``. Lists and their queries are cut into tasks of a bounded size.

    Returns query_id, rank (from 1), vec_id and score (the exact distance); ties go to the smaller vec_id, and
    a query has fewer rows if there are fewer candidates.
    """
    spark = table.sparkSession
    rows = usable_vectors(table.select("vec_id", "embedding"))
    schema = "query_id long, rank int, vec_id long, score double"
    n = rows.count()
    if n < 2:
        return spark.createDataFrame([], schema)
    sample = sample_matrix(rows, "vec_id")
    centres = cluster_centres(sample, max(1, min(round(n ** 0.5), len(sample) // 40)))
    probes = probes_for(sample, centres, k, recall)
    width = sample.shape[1]
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))[0]
    index = spark.sparkContext.broadcast((centres, turn))

    def assign(lists: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    apart = squared_distances(matrix(batch.column(1).to_numpy(zero_copy_only=False)), index.value[0])
                    nearest = np.argsort(apart, 1, kind="stable")[:, :lists]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.tolist(), pa.list_(pa.int32()))],
                                                     ["vec_id", "embedding", "lists"])
        return run

    listed = "vec_id long, embedding array<double>, lists array<int>"
    as_double = F.col("embedding").cast("array<double>").alias("embedding")
    candidates = stored(rows.select("vec_id", as_double).mapInArrow(assign(1), listed)
                        .select("vec_id", "embedding", F.col("lists")[0].alias("list")), folder, "lists")
    asked = stored(usable_vectors(queries.select("vec_id", "embedding")).where(F.size("embedding") == width)
                   .select("vec_id", as_double).mapInArrow(assign(probes), listed)
                   .select("vec_id", "embedding", F.explode("lists").alias("list")), folder, "queries")

    parts = (candidates.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TASK_VECTORS).cast("int").alias("v_parts"))
             .join(asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / TASK_QUERIES).cast("int").alias("q_parts")), "list"))
    deal = lambda own, other: [F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own[0]),
                               F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other[0])]
    v = candidates.join(parts, "list").select("list", "vec_id", "embedding", *deal("v_parts", "q_parts"))
    q = asked.join(parts, "list").select("list", "vec_id", "embedding", *deal("q_parts", "v_parts"))

    def scan(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            ids, x, asked_x = vectors["vec_id"].to_numpy(), matrix(vectors["embedding"]), matrix(queries["embedding"])
            rotated, asked_rotated = x @ index.value[1], asked_x @ index.value[1]
            for query_id, query, rotated_query in zip(queries["vec_id"].tolist(), asked_x, asked_rotated):
                near, score = scan_list(ids, x, rotated, query_id, query, rotated_query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near, "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    hits = (v.groupBy("list", "v", "q").cogroup(q.groupBy("list", "v", "q"))
            .applyInPandas(scan, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector: query_id, rank, vec_id, score."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 100 = 0"), run_folder(spark, "nearest"))
