"""Nearest neighbours by inner product, with a forest of random-projection trees.

Trees are fitted on a bounded sample and then index every vector. A query walks
all trees through one priority queue, nearest splits first, until it has seen
enough leaves. The vectors of those leaves are compared with it exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the trees are fitted on at most.
SAMPLE = 20_000
TREES = 8
#: A leaf holds about this share of the vectors.
LEAF_SHARE = 1 / 32
#: Leaves that a query looks into, over all trees.
LEAVES = 32
#: Vectors of a leaf that one task compares at a time; fuller leaves are dealt out in parts.
PART = 4096
_TREE_BITS = 20


@dataclass
class Tree:
    """Splits as arrays; a child below 0 is leaf ``-child - 1``."""

    normal: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf: int, random: np.random.Generator) -> Tree:
        normal, cut, child, leaves = [], [], [], 0
        todo = [(np.arange(len(points)), None)]
        while todo:
            rows, parent = todo.pop()
            pair = points[random.choice(rows, 2)] if len(rows) > leaf else None
            side = None
            if pair is not None:
                direction = pair[0] - pair[1]
                height = points[rows] @ direction
                middle = np.median(height)
                side = height > middle
            if side is None or not side.any():  # small enough, or too many equal vectors to part
                leaves += 1
                own = -leaves
            else:
                own = len(cut)
                length = np.linalg.norm(direction)
                normal.append(direction / length)
                cut.append(middle / length)
                child.append([0, 0])
                todo += [(rows[~side], (own, 0)), (rows[side], (own, 1))]
            if parent:
                child[parent[0]][parent[1]] = own
        dims = points.shape[1]
        return cls(np.array(normal).reshape(-1, dims), np.array(cut), np.array(child, int).reshape(-1, 2))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point."""
        at = np.full(len(points), 0 if len(self.cut) else -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = np.einsum("ij,ij->i", points[inner], self.normal[node]) > self.cut[node]
            at[inner] = self.child[node, side.astype(int)]
        return -at - 1


def search(forest: list[Tree], query: np.ndarray, leaves: int) -> list[int]:
    """Leaves to look into, as keys, over all trees: those behind the nearest splits first."""
    heights = [tree.normal @ query - tree.cut for tree in forest]
    queue = [(0.0, number, 0 if len(tree.cut) else -1) for number, tree in enumerate(forest)]
    found: list[int] = []
    while queue and len(found) < leaves:
        far, number, node = heapq.heappop(queue)
        while node >= 0:
            height = heights[number][node]
            near = int(height > 0)
            heapq.heappush(queue, (far + height * height, number, int(forest[number].child[node, 1 - near])))
            node = int(forest[number].child[node, near])
        found.append((number << _TREE_BITS) - node - 1)
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), len(values) // max(1, len(column)))


def _nearest(k: int):
    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and members.num_rows:
            ids = members["vec_id"].to_numpy()
            asked = queries["query_id"].to_numpy()
            points, wanted = (_matrix(t["v"].combine_chunks()) for t in (members, queries))
            for start in range(0, len(asked), 512):
                rough = wanted[start:start + 512] @ points.T
                least = np.partition(rough, -min(k + 1, len(ids)), 1)[:, -min(k + 1, len(ids))]
                for row, own in enumerate(asked[start:start + 512]):
                    near = np.flatnonzero((rough[row] >= least[row] - 1e-9) & (ids != own))
                    score = (points[near] * wanted[start + row]).sum(1)  # equal vectors score alike
                    order = np.lexsort((ids[near], -score))[:k]
                    out.append((np.full(len(order), own), ids[near][order], score[order]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, leaves: int = LEAVES, trees: int = TREES,
            sample: int = SAMPLE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearly always.

    Both tables have ``vec_id`` and ``embedding``; a query does not find its own
    id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    exact inner product in double precision; ties go to the smaller id. With few
    vectors the search is exact, and a query gets all others.

    Vectors take no part if they or their id are null, if they are all zero,
    hold a null, infinite or undefined number, or differ in length from most of
    the sample. Rows that repeat an id count once each but give one result row.
    Other columns are ignored.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & good & F.exists(v, lambda x: x != 0))

    rows = usable(vectors)
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("v").toArrow()["v"].combine_chunks()
    size = int(np.bincount(picked.value_lengths().to_numpy()).argmax()) if len(picked) else 0
    rows, asked = (df.where(F.size("v") == size) for df in (rows, usable(queries)))
    points = _matrix(picked.filter(pa.compute.equal(picked.value_lengths(), size)))
    random = np.random.default_rng(1)
    leaf = max(64, int(len(points) * LEAF_SHARE))
    forest = [Tree.grow(points, leaf, random) for _ in range(trees if len(points) > leaf else min(1, len(points)))]
    shared = spark.sparkContext.broadcast(forest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["v"])
            for number, tree in enumerate(shared.value):
                yield pa.RecordBatch.from_arrays(
                    [pa.array((number << _TREE_BITS) + tree.leaves(matrix)), batch["vec_id"], batch["v"]],
                    names=["leaf", "vec_id", "v"])

    members = rows.mapInArrow(route, "leaf long, vec_id long, v array<double>")
    # One count for each leaf, and trees are bounded: this table is small.
    parts = spark.sparkContext.broadcast({r.leaf: -(-r["count"] // PART) for r in members.groupBy("leaf").count().collect()})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, leaf, part) for i, query in enumerate(_matrix(batch["v"]))
                     for leaf in search(shared.value, query, leaves) for part in range(parts.value.get(leaf, 0))]
            row, leaf, part = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(part), batch["vec_id"].take(pa.array(row)), batch["v"].take(pa.array(row))],
                names=["leaf", "part", "query_id", "v"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in route(batches):
            n = np.array([parts.value[leaf] for leaf in batch["leaf"].to_pylist()], np.int64)
            yield batch.append_column("part", pa.array(batch["vec_id"].to_numpy() % n))

    asked = asked.mapInArrow(ask, "leaf long, part long, query_id long, v array<double>")
    held = rows.mapInArrow(deal, "leaf long, vec_id long, v array<double>, part long")
    found = (asked.groupBy("leaf", "part").cogroup(held.groupBy("leaf", "part"))
             .applyInArrow(_nearest(k), "query_id long, vec_id long, score double").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
