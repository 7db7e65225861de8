"""Nearest vectors through a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector then goes to a leaf. A query
visits leaves best-bin-first: a priority queue holds the branches not taken yet, by the
distance to their centres. The number of visits is raised on trial queries until the
wanted recall is reached, and a query goes on until its leaves hold enough vectors. Equal
vectors are one entry of the index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.tables import new_store

SAMPLE_VECTORS = 20_000
BRANCHES, LEAF_VECTORS = 8, 100
TRIALS, TARGET_RECALL = 200, 0.97
SLICE_VECTORS = 4096


@dataclass
class Node:
    leaf: int = -1
    centres: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1)


class Tree:
    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_size: int = LEAF_VECTORS, seed: int = 5):
        self.leaves, self.random = 0, np.random.default_rng(seed)
        self.branches, self.leaf_size = branches, leaf_size
        self.root = self._grow(sample)

    def _grow(self, points: np.ndarray) -> Node:
        centres = points[self.random.choice(len(points), min(self.branches, len(points)), replace=False)] if len(points) else points
        if len(points) > self.leaf_size:
            for _ in range(12):
                own = _distances(points, centres).argmin(1)
                centres = np.array([points[own == k].mean(0) if (own == k).any() else c for k, c in enumerate(centres)])
            own = _distances(points, centres).argmin(1)
            if len(np.unique(own)) > 1:
                return Node(centres=centres, children=[self._grow(points[own == k]) for k in range(len(centres))])
        self.leaves += 1
        return Node(leaf=self.leaves - 1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaf, waiting = np.zeros(len(points), np.int64), [(self.root, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            if node.leaf >= 0:
                leaf[rows] = node.leaf
            elif len(rows):
                own = _distances(points[rows], node.centres).argmin(1)
                waiting += [(child, rows[own == k]) for k, child in enumerate(node.children)]
        return leaf

    def visits(self, query: np.ndarray, limit: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first `limit` leaves, best bin first, and more until they hold `least` entries
        by the `sizes` of leaves."""
        found, queue, made, held = [], [(0.0, 0, self.root)], 1, 0
        while queue and (len(found) < limit or held < least):
            node = heapq.heappop(queue)[2]
            while node.leaf < 0:
                far = _distances(query[None], node.centres)[0]
                best = int(far.argmin())
                for k, child in enumerate(node.children):
                    if k != best:
                        heapq.heappush(queue, (float(far[k]), made := made + 1, child))
                node = node.children[best]
            found.append(node.leaf)
            held += 0 if sizes is None else int(sizes[node.leaf])
        return found

    def calibrate(self, sample: np.ndarray, k: int, recall: float) -> int:
        """The fewest visits that find the share `recall` of the `k` nearest in the sample."""
        leaf, trials = self.leaf_of(sample), sample[:TRIALS]
        nearest = np.argsort(_distances(trials, sample), axis=1, kind="stable")[:, 1:k + 1]
        needed = []
        for query, near in zip(trials, nearest):
            place = {name: n for n, name in enumerate(self.visits(query, self.leaves), 1)}
            needed += [place[name] for name in leaf[near].tolist()]
        return int(np.quantile(needed, recall, method="higher")) if needed else self.leaves


def _usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles), without null, zero and non-finite vectors. Of vectors
    of several lengths the most common length counts."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select("vec_id", vector.alias("vector"))
    common = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (common["n"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(rows: DataFrame, k: int) -> DataFrame:
    """The `k` nearest entries of each query in each leaf slice of `rows(leaf, slice, role,
    name, vector)`; queries (role 0) come first and wait for the entries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, names, queries = None, [], []
        best: list[tuple[np.ndarray, np.ndarray]] = []

        def results() -> pa.RecordBatch:
            out = [(n, e, d) for n, (entries, far) in zip(names, best) for e, d in zip(entries.tolist(), far.tolist())]
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.float64()))], ["query", "entry", "score"])

        for batch in batches:
            leaf, part, role = (batch.column(c).to_numpy() for c in ("leaf", "slice", "role"))
            edges = np.flatnonzero(np.append(True, (leaf[1:] != leaf[:-1]) | (part[1:] != part[:-1]) | (role[1:] != role[:-1])))
            for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(leaf)]):
                if (leaf[a], part[a]) != key:
                    yield results()
                    key, names, queries, best = (leaf[a], part[a]), [], [], []
                name, vector = batch.column("name").to_numpy()[a:b], _matrix(batch.column("vector").slice(a, b - a))
                if role[a] == 0:
                    names += name.tolist()
                    queries += list(vector)
                    best += [(np.zeros(0, np.int64), np.zeros(0))] * len(name)
                    continue
                for i, query in enumerate(queries):
                    far = np.append(best[i][1], np.sqrt(((vector - query) ** 2).sum(1)))
                    entries = np.append(best[i][0], name)
                    order = np.lexsort((entries, far))[:k]
                    best[i] = entries[order], far[order]
        yield results()

    return (rows.repartition("leaf", "slice").sortWithinPartitions("leaf", "slice", "role")
            .mapInArrow(search, "query long, entry long, score double"))


def nearest_vectors(spark: SparkSession, vectors: DataFrame, every: int = 100, k: int = 10,
                    recall: float = TARGET_RECALL) -> DataFrame:
    """For each vector whose vec_id is divisible by `every` its `k` nearest others by
    Euclidean distance: query_id, rank, vec_id, score. Ties go to the smaller vec_id.

    Null, zero and non-finite vectors take no part. With fewer than `k` others all are
    returned. vec_id is the key: a repeated row counts once. Other columns are ignored.
    """
    store = new_store(spark, "neighbours")
    usable = store.write(_usable(vectors).dropDuplicates(["vec_id"]), "usable")
    # An entry is a distinct vector, named by its smallest id. More than k + 1 ids of one
    # vector are never needed, as ties go to the smaller ids.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = usable.withColumn("n", rank).where(F.col("n") <= k + 1)
    entries = store.write(first.groupBy("vector").agg(F.min("vec_id").alias("name"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "entries")
    # Thinned by hash before it is put in order, so the last task gets a bounded number.
    chance = F.xxhash64("name").bitwiseAND((1 << 30) - 1) / float(1 << 30)
    thinned = entries.select("name", "vector").where(chance * entries.count() <= 2.0 * SAMPLE_VECTORS + 100)
    sample = thinned.orderBy(F.xxhash64("name")).limit(SAMPLE_VECTORS).toArrow()
    points = _matrix(sample["vector"].combine_chunks()) if len(sample) else np.zeros((0, 1))
    tree = Tree(points)
    shared, visited = spark.sparkContext.broadcast(tree), max(tree.calibrate(points, k, recall), 2)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(_matrix(batch.column("vector"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("name"), batch.column("vector")], ["leaf", "name", "vector"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [shared.value.visits(q, visited, sizes, k + 1) for q in _matrix(batch.column("vector"))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(leaves, pa.list_(pa.int64())), batch.column("name"), batch.column("vector")], ["leaves", "name", "vector"])

    placed = store.write(entries.select("name", "vector").mapInArrow(place, "leaf long, name long, vector array<double>"), "placed")
    sizes = np.zeros(max(tree.leaves, 1), np.int64)
    for row in placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect():  # one row for each leaf
        sizes[row["leaf"]] = row["n"]
    slices = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / SLICE_VECTORS).alias("slices"))
    index = placed.join(F.broadcast(slices), "leaf").select(
        "leaf", F.pmod(F.xxhash64("name"), "slices").alias("slice"), F.lit(1).alias("role"), "name", "vector")
    asking = usable.where(F.col("vec_id") % every == 0).join(entries.select("vector", "name"), "vector").select("vec_id", "name")
    asking = store.write(asking, "asking")
    asked = entries.join(asking.select("name").distinct(), "name", "left_semi").select("name", "vector")
    queries = (asked.mapInArrow(visit, "leaves array<long>, name long, vector array<double>")
               .select(F.explode("leaves").alias("leaf"), "name", "vector").join(F.broadcast(slices), "leaf")
               .select("leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"), F.lit(0).alias("role"), "name", "vector"))
    found = _search(index.union(queries), k + 1)
    closest = Window.partitionBy("query").orderBy("score", "entry")
    found = store.write(found.withColumn("n", F.row_number().over(closest)).where(F.col("n") <= k + 1).drop("n"), "found")
    # Back to ids: every query gets the ids of its entries, itself left out.
    others = (asking.join(found, asking["name"] == found["query"]).join(entries.select(F.col("name").alias("entry"), "ids"), "entry")
              .select(F.col("vec_id").alias("query_id"), "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))
