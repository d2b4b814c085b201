"""Approximate nearest neighbours by inner product, with a tree of k-means centres.

The tree is fitted on a bounded sample; every vector goes to one of its leaves. A
search walks the tree best bin first: a priority queue holds the branches met so
far, and the one whose centre fits the query best is opened next. How many
leaves a search visits is calibrated: for a few queries the true neighbours are
found among all vectors, and visits widen until enough of them are reached.

Visits widen in rounds: what a query has found so far is the least that further
leaves must offer. Queries meet the vectors of a leaf in blocks, so a crowded
leaf is spread over many tasks.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import stored

BRANCHES = 8
LEAF_ROWS = 1024  # vectors that a leaf should hold
MAX_LEAVES = 1 << 14  # beyond some 16 million vectors leaves grow instead, so that the tree stays some megabytes
SAMPLE_ROWS = 32  # vectors to fit on, for each leaf
CALIBRATION_QUERIES = 256
RECALL = 0.95  # of the calibration queries' true neighbours
BLOCK_ROWS, BLOCK_QUERIES = 1 << 13, 1 << 10  # of a leaf that meet in one task
FOUND = "query long, vec_id long, score double"


@dataclass
class Tree:
    """Nodes in one list. Children of a node stand together: from ``child`` up to ``end``; a node without any is leaf number ``leaf``."""

    centres: np.ndarray
    child: np.ndarray
    end: np.ndarray
    leaf: np.ndarray

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node the child with the nearest centre."""
        nodes = np.zeros(len(vectors), np.int64)
        while len(inner := np.unique(nodes[self.end[nodes] > 0])):
            for node in inner:
                own = np.flatnonzero(nodes == node)
                nodes[own] = self.child[node] + nearest_centre(vectors[own], self.centres[self.child[node] : self.end[node]])
        return self.leaf[nodes]

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """The leaves in the order in which a search opens them."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            low, high = int(self.child[node]), int(self.end[node])
            if not high:
                yield int(self.leaf[node])
            for x, own in zip((self.centres[low:high] @ query).tolist(), range(low, high)):
                heapq.heappush(queue, (-x, own))


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)


def cluster(vectors: np.ndarray, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """K-means: the centres that have vectors, and each vector's."""
    centres = vectors[rng.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
    for _ in range(rounds):
        own = nearest_centre(vectors, centres)
        centres = np.stack([vectors[own == i].mean(axis=0) for i in np.unique(own)])
    return centres, nearest_centre(vectors, centres)


def fit(vectors: np.ndarray, leaf_rows: int, seed: int = 0) -> Tree:
    """Split the vectors again and again until at most ``leaf_rows`` are left, or equal ones."""
    rng = np.random.default_rng(seed)
    centres, child, end, rows = [vectors.mean(axis=0)], [0], [0], [np.arange(len(vectors))]
    for node in itertools.count():
        if node == len(rows):
            break
        if len(rows[node]) <= leaf_rows:
            continue
        found, own = cluster(vectors[rows[node]], rng)
        if len(np.unique(own)) < 2:
            continue
        child[node], end[node] = len(rows), len(rows) + len(found)
        for i, centre in enumerate(found):
            centres.append(centre)
            rows.append(rows[node][own == i])
            child.append(0)
            end.append(0)
    inner = np.array(end) > 0
    return Tree(np.stack(centres), np.array(child), np.array(end), np.where(inner, -1, np.cumsum(~inner) - 1))


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def nearest(ids: np.ndarray, queries: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None) -> list[np.ndarray]:
    """Query ids, vector ids and inner products of each query's ``k`` best, ties to smaller ids; none below the query's ``least``.

    Products in blocks find who may be among the best; those are added up one
    component after the other, so that equal vectors have equal products.
    """
    out = []
    for at in range(0, len(ids), BLOCK_QUERIES):
        own, part = ids[at : at + BLOCK_QUERIES], queries[at : at + BLOCK_QUERIES]
        rough = part @ vectors.T
        low = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
        low = low if least is None else np.maximum(low, least[at : at + BLOCK_QUERIES])
        slack = 1e-12 * np.linalg.norm(part, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0)
        i, j = np.nonzero(rough >= (low - slack)[:, None])
        exact = np.cumsum(part[i] * vectors[j], axis=1)[:, -1]
        out.append(best([own[i], vec_ids[j], exact], k))
    return [np.concatenate(x) for x in zip(*out)]


def best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    query, vec_id, score = found
    order = np.lexsort((vec_id, -score, query))
    begins = np.flatnonzero(np.diff(query[order], prepend=query[order][:1] - 1))
    place = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
    return [x[order[place < k]] for x in found]


def rows_of(found: list[np.ndarray]) -> dict:
    return dict(zip(("query", "vec_id", "score"), found, strict=True))


def scanner(ids: np.ndarray, queries: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search all vectors of a task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                new = nearest(ids, queries, part["vec_id"].to_numpy(), matrix(part["vector"]), k)
                found = best([np.concatenate(x) for x in zip(found, new)], k)
        yield pa.RecordBatch.from_pydict(rows_of(found))
    return scan


def k_best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def visits_needed(tree: Tree, queries: dict[int, np.ndarray], neighbours: list[tuple[int, int]], recall: float) -> int:
    """How many leaves a search must open to reach this share of the true neighbours, given as query and leaf."""
    depth = []
    for query, own in itertools.groupby(sorted(neighbours), key=lambda x: x[0]):
        places = {leaf: i for i, leaf in enumerate(tree.best_first(queries[query]), 1)}
        depth += [places[leaf] for _, leaf in own]
    return sorted(depth)[math.ceil(recall * len(depth)) - 1] if depth else 1


def widening(visits: int) -> Iterator[tuple[int, int]]:
    """Cut a search's visits into rounds, each with four times as many leaves as the one before."""
    low, step = 0, 1
    while low < visits:
        yield low, min(visits, low + step)
        low, step = low + step, 4 * step


def meet(asked: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each leaf for each query that opens it, if they reach the query's ``least``."""
    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not len(asked) or not len(given):
            return pa.table(rows_of([np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]))
        return pa.table(rows_of(nearest(asked["query"].to_numpy(), matrix(asked["vector"]), given["vec_id"].to_numpy(), matrix(given["vector"]), k, asked["least"].to_numpy())))

    blocks = index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks")).join(
        asked.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "leaf")
    blocks = F.broadcast(blocks)  # a row for each leaf of the tree
    own, every = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)), lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = asked.join(blocks, "leaf").select("leaf", own("query", "query_blocks").alias("q"), every("row_blocks").alias("r"), "query", "vector", "least")
    right = index.join(blocks, "leaf").select("leaf", own("vec_id", "row_blocks").alias("r"), every("query_blocks").alias("q"), "vec_id", "vector")
    return left.groupBy("leaf", "q", "r").cogroup(right.groupBy("leaf", "q", "r")).applyInArrow(compare, FOUND)


def usable(vector: Column) -> Column:
    """No null and no infinite component, and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return finite & F.exists(vector, lambda x: x != 0)


def search(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest found for every row that ``is_query`` marks, itself left out.

    ``vectors`` has vec_id and vector. Nearness is the inner product in double
    precision; ties go to the smaller vec_id. Vectors that are null, zero or
    hold a null or non-finite component take no part, nor do those of another
    length than most. Of equal vectors only the ``k`` + 1 smallest ids can ever
    be found, so the index holds no more of them, and equal queries are searched once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("asked")).where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").select("size").head(1)
    if not lengths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths[0]["size"])
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    index = stored(rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("vec_id", "vector"))
    n = index.count()
    leaves = min(MAX_LEAVES, math.ceil(n / LEAF_ROWS))
    share = min(1.0, SAMPLE_ROWS * leaves / n) if leaves > 1 else 0.0
    chosen = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = matrix(index.where(chosen | F.lit(leaves == 1)).select("vector").limit(2 * SAMPLE_ROWS * MAX_LEAVES).toArrow()["vector"])
    tree = fit(sample, max(1, len(sample) // leaves))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.place(matrix(batch["vector"]))))

    kind = index.schema["vector"].dataType.simpleString()
    index = stored(index.mapInArrow(place, f"vec_id long, vector {kind}, leaf long"))
    queries = stored(rows.where("asked").groupBy("vector").agg(F.min("vec_id").alias("query")))

    few = queries.orderBy(F.xxhash64("query"), "query").limit(CALIBRATION_QUERIES).toArrow()
    if not len(few):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ids, asked = few["query"].to_numpy(), matrix(few["vector"])
    true = k_best(index.select("vec_id", "vector").mapInArrow(scanner(ids, asked, k), FOUND), k).join(index.select("vec_id", "leaf").distinct(), "vec_id")
    visits = visits_needed(tree, dict(zip(ids.tolist(), asked)), [tuple(x) for x in true.select("query", "leaf").collect()], recall)

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(itertools.islice(tree.best_first(x), visits)) for x in matrix(batch["vector"])]
            yield batch.append_column("leaves", pa.array(found, pa.list_(pa.int64())))

    opened = stored(queries.mapInArrow(open_leaves, f"vector {kind}, query long, leaves array<long>").select("query", "vector", F.posexplode("leaves").alias("place", "leaf")))
    found = None
    for low, high in widening(visits):
        part = opened.where(F.col("place").between(low, high - 1))
        least = part.withColumn("least", F.lit(float("-inf"))) if found is None else part.join(
            found.where(F.col("place") == k + 1).select("query", F.col("score").alias("least")), "query", "left").fillna(float("-inf"), "least")
        new = meet(least, index, k + 1)
        found = stored(k_best(new if found is None else new.union(found.select("query", "vec_id", "score")), k + 1))
    lists = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    every_query = rows.where("asked").select(F.col("vec_id").alias("query_id"), "vector").join(queries, "vector").select("query_id", "query")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return every_query.join(lists, "query").select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return search(rows, F.col("vec_id") % 20 == 0)
