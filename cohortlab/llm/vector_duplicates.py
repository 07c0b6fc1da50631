"""Near-duplicate vectors, found by range search on a pruned neighbour graph built over overlapping shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.common import block_tasks, run_folder, stored
from cohortlab.llm.components import connected_components
from cohortlab.llm.vectors import cluster_centres, matrix, sample_matrix, squared_distances, usable_vectors

#: Vectors of one label that one task may hold.
TASK_VECTORS = 4_000
#: Shards that each vector joins at least when there are several, and sampled vectors that each centre is fitted on.
LEAST_OVERLAP, CENTRE_VECTORS = 3, 10
#: Neighbours that pruning chooses from and keeps, and how much nearer another neighbour must be to replace one.
CANDIDATES, DEGREE, PRUNE = 32, 12, 1.2
#: The search goes on from nodes this far below the least similarity.
SEARCH_SLACK = 0.04
#: Vectors with and without found links whose links are counted by brute force, and the least share that must be found.
AUDITED_LINKED, AUDITED_ALONE, LEAST_RECALL = 300, 100, 0.98
#: Made-up pairs at the least similarity that tell how far shards must overlap, and the share that may have none in common.
TRIAL_PAIRS, LOST_PAIRS = 20_000, 0.0005


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """For each unit vector, the indices of up to DEGREE neighbours that lie in different directions (-1: none).

    The nearest candidate stays; others stay unless a kept one is closer to them, by the factor PRUNE, than
    the vector itself. A few far candidates keep distant parts within reach.
    """
    n = len(x)
    near, far = min(CANDIDATES - 4, n - 1), min(4, n - 1)
    chosen = np.empty((n, near + far), np.int64)
    random = np.random.default_rng(5)
    for start in range(0, n, 1000):
        rows = np.arange(start, min(start + 1000, n))
        alike = x[rows] @ x.T
        alike[np.arange(len(rows)), rows] = -np.inf
        top = np.argpartition(-alike, near - 1, 1)[:, :near]
        both = np.concatenate([top, (rows[:, None] + random.integers(1, n, (len(rows), far))) % n], 1)
        chosen[rows] = np.take_along_axis(both, np.argsort(-np.take_along_axis(alike, both, 1), 1, kind="stable"), 1)
    kept = np.full((n, DEGREE), -1)
    for start in range(0, n, 1000):
        block = chosen[start:start + 1000]
        own = 1 - np.einsum("nd,ncd->nc", x[start:start + 1000], x[block])
        between = 1 - np.einsum("nad,nbd->nab", x[block], x[block])
        alive, degree = np.ones(block.shape, bool), np.zeros(len(block), np.int64)
        for c in range(block.shape[1]):
            take = np.flatnonzero(alive[:, c] & (degree < DEGREE))
            kept[start + take, degree[take]] = block[take, c]
            degree[take] += 1
            alive[take] &= PRUNE * between[take, c] > own[take]
    return kept


def linked_from(start: int, x: np.ndarray, edges: np.ndarray, first: np.ndarray, medoid: int, least: float) -> np.ndarray:
    """Nodes with a cosine of ``least`` or more to node ``start``, by greedy search that widens over its range.

    ``edges[first[k]:first[k + 1]]`` are node k's neighbours. The search walks from the medoid towards the
    vector, then follows all neighbours within the range and a little beyond, from there and from the node itself.
    """
    query, at, reached = x[start], medoid, x[medoid] @ x[start]
    while True:
        around = edges[first[at]:first[at + 1]]
        alike = x[around] @ query
        if not len(around) or alike.max() <= reached:
            break
        at, reached = int(around[alike.argmax()]), alike.max()
    seen = np.zeros(len(x), bool)
    frontier = np.unique([at, start])
    seen[frontier] = True
    found = [frontier[x[frontier] @ query >= least]]
    while len(frontier):
        around = np.unique(np.concatenate([edges[first[k]:first[k + 1]] for k in frontier]))
        around = around[~seen[around]]
        seen[around] = True
        alike = x[around] @ query
        found.append(around[alike >= least])
        frontier = around[alike >= least - SEARCH_SLACK]
    found = np.concatenate(found)
    return found[found != start]


def _unit(column) -> np.ndarray:
    x = matrix(column)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def first_overlap(x: np.ndarray, centres: np.ndarray, least: float) -> int:
    """How many shards each vector must join so that nearly all pairs with a cosine of ``least`` share one.

    Real pairs may be too rare to show it, so unit vectors are paired with others in random directions from them.
    """
    random = np.random.default_rng(7)
    lost_at = np.zeros(len(centres) + 1, np.int64)
    for _ in range(0, TRIAL_PAIRS, 1000):
        a = x[random.integers(0, len(x), 1000)]
        aside = random.normal(size=a.shape)
        aside -= (aside * a).sum(1, keepdims=True) * a
        aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-12)
        b = least * a + np.sqrt(max(0, 1 - least * least)) * aside
        ranks = [squared_distances(v, centres).argsort(1).argsort(1) for v in (a, b)]
        needed = np.maximum(*ranks).min(1) + 1
        lost_at += (needed[:, None] > np.arange(len(centres) + 1)).sum(0)
    return max(min(LEAST_OVERLAP, len(centres)), int((lost_at <= LOST_PAIRS * TRIAL_PAIRS).argmax()))


def planned_shards(sample: np.ndarray, largest: int, least: float) -> tuple[np.ndarray, int]:
    """Cluster centres of the shards, and how many shards each vector joins, so that vectors are copied least.

    ``largest`` is the size of the largest label. A vector is copied to each of its shards, and more often where a
    shard outgrows a task and is compared in blocks. More shards are smaller but must overlap further.
    """
    centres, overlap, fewest = cluster_centres(sample, 1), 1, copies_per_vector(largest)
    shards = -(-LEAST_OVERLAP * largest // TASK_VECTORS)
    for wanted in (shards, 2 * shards):
        wanted = min(wanted, len(sample) // CENTRE_VECTORS)
        if LEAST_OVERLAP < fewest and LEAST_OVERLAP < wanted:
            finer = cluster_centres(sample, wanted)
            joined = first_overlap(sample, finer, least)
            copies = joined * copies_per_vector(-(-joined * largest // len(finer)))
            if copies < fewest:
                centres, overlap, fewest = finer, joined, copies
    return centres, overlap


def copies_per_vector(size: int) -> int:
    """Tasks that each vector of a shard takes part in when all its blocks meet."""
    return 1 if size <= TASK_VECTORS else -(-2 * size // TASK_VECTORS) - 1


def _search(classes: DataFrame, centres: np.ndarray, overlap: int, least: float, folder: str, exact: bool = False) -> DataFrame:
    """Links of every class: vec_id, found (linked rows of other classes) and linked (some of their ids).

    With ``exact``, all vectors of a task are compared instead of searching its graph.
    """
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _unit(batch.column(3).to_numpy(zero_copy_only=False))
                near = np.sort(np.argsort(squared_distances(x, shared.value), 1)[:, :overlap], 1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.tolist(), pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "shards"])

    members = (classes.select("vec_id", "label", "copies", "embedding")
               .mapInArrow(shard, "vec_id long, label string, copies long, embedding array<double>, shards array<int>")
               .withColumn("shard", F.explode("shards")).withColumn("place", F.struct("label", "shard")))
    tasks = stored(block_tasks(members, "place", "vec_id", TASK_VECTORS), folder, f"shards-{overlap}")

    def build(batch: pd.DataFrame) -> pd.DataFrame:
        ids, graph = batch["vec_id"].to_numpy(), pruned_graph(_unit(batch["embedding"])) if len(batch) > 1 else np.empty((1, 0), int)
        node, slot = np.nonzero(graph >= 0)
        a, b = ids[node], ids[graph[node, slot]]
        return pd.DataFrame({"vec_id": np.append(a, b), "neighbour": np.append(b, a)})

    key = ["place", "task_i", "task_j"]
    edges = (tasks.groupBy(*key).applyInPandas(build, "vec_id long, neighbour long")
             .groupBy("vec_id").agg(F.collect_set("neighbour").alias("neighbours")))

    def search(batch: pd.DataFrame) -> pd.DataFrame:
        ids, x = batch["vec_id"].to_numpy(), _unit(batch["embedding"])
        order = np.argsort(ids)
        lists = [np.asarray(v if v is not None else [], np.int64) for v in batch["neighbours"]]
        flat, owner = np.concatenate(lists), np.repeat(np.arange(len(ids)), [len(v) for v in lists])
        at = order[np.minimum(np.searchsorted(ids, flat, sorter=order), len(ids) - 1)]
        here = ids[at] == flat  # the others lie in shards that this task does not hold
        edges, first = at[here], np.append(0, np.cumsum(np.bincount(owner[here], minlength=len(ids))))
        medoid = int((x @ x.mean(0)).argmax())
        copies, block, shards = batch["copies"].to_numpy(), batch["block"].to_numpy(), np.array(batch["shards"].tolist())
        shard, task_i, task_j = batch["shard"].iloc[0], batch["task_i"].iloc[0], batch["task_j"].iloc[0]
        if exact:
            links = [found[found != k] for k in range(len(ids)) for found in [np.flatnonzero(x @ x[k] >= least)]]
        else:
            links = [linked_from(k, x, edges, first, medoid, least) for k in range(len(ids))]
        counts = np.zeros(len(ids), np.int64)
        for k, found in enumerate(links):
            # two vectors can meet in several tasks; the first shard that holds both counts them, once
            common = (shards[found][:, :, None] == shards[k][None, None]).any(2)
            counted = np.where(common, shards[found], np.iinfo(np.int32).max).min(1, initial=np.iinfo(np.int32).max) == shard
            counted &= (block[found] != block[k]) | ((task_i == 0) & ((task_j == block[k]) | ((block[k] == 0) & (task_j <= 1))))
            counts[k] = copies[found[counted]].sum()
        root, unseen = np.arange(len(ids)), np.ones(len(ids), bool)
        for start in range(len(ids)):
            stack = [start] if unseen[start] else []
            unseen[start] = False
            while stack:
                k = stack.pop()
                root[k] = start
                new = links[k][unseen[links[k]]]
                unseen[new] = False
                stack.extend(new.tolist())
        return pd.DataFrame({"vec_id": ids, "found": counts, "linked": ids[root]})

    with_edges = tasks.withColumn("neighbours", F.lit(None).cast("array<long>")) if exact else tasks.join(edges, "vec_id", "left")
    return stored(with_edges.groupBy(*key).applyInPandas(search, "vec_id long, found long, linked long"),
                  folder, f"links-{overlap}")


def brute_force_links(classes: DataFrame, audited: DataFrame, least: float) -> DataFrame:
    """Number of linked rows of a bounded set of classes, each compared with all rows: vec_id, truth."""
    rows = audited.select("vec_id", "label", "embedding").collect()
    ids, labels = np.array([r.vec_id for r in rows]), np.array([r.label for r in rows], object)
    shared = classes.sparkSession.sparkContext.broadcast(_unit([r.embedding for r in rows]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                alike = shared.value @ _unit(batch.column(3).to_numpy(zero_copy_only=False)).T >= least
                alike &= labels[:, None] == np.array(batch.column(1).to_pylist(), object)[None]
                alike &= ids[:, None] != batch.column(0).to_numpy()[None]
                yield pa.RecordBatch.from_pydict({"vec_id": ids, "truth": alike @ batch.column(2).to_numpy()})

    return (classes.select("vec_id", "label", "copies", "embedding").mapInArrow(compare, "vec_id long, truth long")
            .groupBy("vec_id").agg(F.sum("truth").alias("truth")))


def near_duplicate_vectors(table: DataFrame, folder: str, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more.

    ``table`` has vec_id (long, unique, not null), label and embedding; other columns are ignored. Equal vectors of a label are one class. Each
    class joins the shards of its nearest cluster centres; every shard builds a pruned neighbour graph, the
    lists of a vector from all its shards are united, and a range search from each vector over its shards
    finds its links, each confirmed on the vectors themselves. Recall is measured on a bounded set, mostly of
    linked vectors, against brute force; if it is too low, shards overlap more, and at last all vectors of a label are compared.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable by links,
    itself included) and kept (vec_id = component_id). A null label or unusable vector links with nothing.
    """
    usable = usable_vectors(table.where("label IS NOT NULL").select("vec_id", "label", "embedding")).select(
        "vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    same = ["label", "embedding"]
    classes = stored(usable.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), folder, "classes")
    alone = table.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    if not largest:
        return alone
    centres, overlap = planned_shards(_unit(sample_matrix(classes, "vec_id")), largest, least)
    exact = False
    while True:
        links = _search(classes, centres[:1], 1, least, f"{folder}/exact", True) if exact else _search(classes, centres, overlap, least, folder)
        found = links.groupBy("vec_id").agg(F.sum("found").alias("found"))
        if exact:
            break
        # vectors with links are rare, so a random choice alone would show little
        drawn = lambda which, n: found.where(which).orderBy(F.xxhash64(F.lit("audit"), "vec_id"), "vec_id").limit(n).select("vec_id")
        audited = classes.join(drawn("found > 0", AUDITED_LINKED).union(drawn("found = 0", AUDITED_ALONE)), "vec_id")
        true, hit = (brute_force_links(classes, audited, least).join(found, "vec_id")
                     .agg(F.sum("truth"), F.sum(F.least("truth", "found"))).first())
        if not true or hit >= LEAST_RECALL * true:
            break
        exact, overlap = overlap == len(centres), min(2 * overlap, len(centres))
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("linked").alias("b")), f"{folder}/groups")
    judged = (classes.join(found, "vec_id").join(groups, F.col("vec_id") == F.col("node"), "left")
              .select(*same, (F.col("found") + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))
    result = usable.join(judged, same).select("vec_id", "n_links", "component_id")
    return (table.select("vec_id").join(result, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of all embeddings: vec_id, n_links, component_id, kept."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), run_folder(spark, "vector-duplicates"))
