"""Nearest neighbours by low-dimensional stable projections in a kd-tree.

Vectors are projected onto a few random Gaussian directions.  For a vector at
distance d, the squared projected distance over d squared follows a chi-square
distribution, so a query visits points by growing projected distance, measures
the real one, and stops once a point closer than its k-th find would almost
surely have shown up by then.

The tree has two parts.  Its top, fitted on a bounded sample, deals all vectors
into cells.  Each query first searches its own cell, which gives it a bound,
and then only those cells whose box passes the same test against that bound.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.session import materialize

DIRECTIONS = 8
CONFIDENCE = 0.995
LEAF = 64


def chi_square_quantile(p: float, freedom: int) -> float:
    """By bisection on the closed form for an even number of degrees."""
    half = freedom // 2
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(half))
    low, high = 0.0, 1000.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


class Tree:
    """A kd-tree over rows of ``points``: boxes in arrays, leaves as slices."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.low, self.high, self.span, self.children = [], [], [], []
        self._grow(points, 0, len(points), leaf)

    def _grow(self, points: np.ndarray, a: int, b: int, leaf: int) -> int:
        here = self.order[a:b]
        own = len(self.span)
        self.low.append(points[here].min(axis=0))
        self.high.append(points[here].max(axis=0))
        self.span.append((a, b))
        self.children.append(None)
        if b - a > leaf:
            axis = int(np.argmax(self.high[own] - self.low[own]))
            middle = (b - a) // 2
            self.order[a:b] = here[np.argpartition(points[here, axis], middle)]
            self.children[own] = (self._grow(points, a, a + middle, leaf),
                                  self._grow(points, a + middle, b, leaf))
        return own

    def by_distance(self, point: np.ndarray):
        """Slices of ``order`` with the least squared distance of their box, nearest first."""
        waiting = [(0.0, 0)]
        while waiting:
            away, node = heapq.heappop(waiting)
            if self.children[node] is None:
                yield away, self.order[slice(*self.span[node])]
                continue
            for child in self.children[node]:
                gap = np.maximum(0, np.maximum(self.low[child] - point, point - self.high[child]))
                heapq.heappush(waiting, (float(gap @ gap), child))


class Cells:
    """The top of the tree: cuts that deal projected points into cells."""

    def __init__(self, sample: np.ndarray, cells: int):
        self.cuts: list[tuple[int, float, int, int]] = []
        self.count = 0
        self.root = self._cut(sample, cells)

    def _cut(self, sample: np.ndarray, cells: int) -> int:
        if cells > 1 and len(sample) > 1:
            axis = int(np.argmax(np.ptp(sample, axis=0)))
            at = float(np.median(sample[:, axis]))
            left = sample[:, axis] < at
            if left.any():
                own = len(self.cuts)
                self.cuts.append((axis, at, 0, 0))
                self.cuts[own] = (axis, at, self._cut(sample[left], cells // 2),
                                  self._cut(sample[~left], cells - cells // 2))
                return own
        self.count += 1
        return -self.count

    def deal(self, points: np.ndarray) -> np.ndarray:
        out = np.zeros(len(points), np.int32)

        def go(node, rows):
            if node < 0:
                out[rows] = -node - 1
                return
            axis, at, left, right = self.cuts[node]
            less = points[rows, axis] < at
            go(left, rows[less])
            go(right, rows[~less])

        go(self.root, np.arange(len(points)))
        return out


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding", cell_rows: int = 16384, sample: int = 20000,
                    seed: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each row that meets the SQL condition
    ``queries`` (on ``vec_id``): ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the Euclidean distance; ties go to the smaller id.

    Every vector is indexed; only the cuts between cells are fitted on a
    sample, of at most ``sample`` vectors.  Equal vectors are indexed once, with
    their ``k + 1`` smallest ids, which is all any answer can need.  Vectors
    that are null, zero, or hold a null or non-finite component take no part,
    nor do those of another length than the most common one or with a null id.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
            .filter("vec_id IS NOT NULL AND exists(vector, x -> x <> 0) AND "
                    "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"))
    width = rows.groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = width["w"]
    rows = rows.filter(F.size("vector") == width)
    few = Window.partitionBy("vector").orderBy("vec_id")
    distinct = materialize(
        rows.distinct().withColumn("n", F.row_number().over(few)).filter(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")

    directions = np.random.default_rng(seed).standard_normal((width, DIRECTIONS))
    total = distinct.count()
    chosen = (distinct.select("vector", F.xxhash64("vector").alias("h")).orderBy("h").limit(sample)
              .toArrow().column("vector").combine_chunks())
    cells = Cells(_vectors(chosen, width) @ directions, -(-total // cell_rows))
    reach = chi_square_quantile(CONFIDENCE, DIRECTIONS)

    def deal(batches):
        for batch in batches:
            points = _vectors(batch.column("vector"), width) @ directions
            yield batch.append_column("cell", pa.array(cells.deal(points)))

    indexed = materialize(distinct.mapInArrow(deal, "vector array<double>, ids array<long>, cell int"),
                          "vector-cells")
    asked = (rows.filter(queries).withColumnRenamed("vec_id", "query_id").distinct()
             .select("vector", F.array("query_id").alias("ids"))
             .mapInArrow(deal, "vector array<double>, ids array<long>, cell int")
             .select(F.col("ids")[0].alias("query_id"), "vector", "cell"))
    found = "query_id long, vec_id long, score double"

    def search(table_q: pa.Table, table_v: pa.Table) -> pa.Table:
        """One cell: ``bound`` is the k-th distance a query already has."""
        out: list[tuple[int, int, float]] = []
        if table_v.num_rows and table_q.num_rows:
            data = _vectors(table_v.column("vector").combine_chunks(), width)
            ids = table_v.column("ids").to_pylist()
            tree = Tree(data @ directions, LEAF)
            asks = _vectors(table_q.column("vector").combine_chunks(), width)
            bounds = table_q.column("bound").to_pylist()
            for own, ask, place, bound in zip(table_q.column("query_id").to_pylist(), asks,
                                              asks @ directions, bounds):
                best: list[tuple[float, int]] = []
                for away, slots in tree.by_distance(place):
                    if away > reach * bound * bound:
                        break
                    far = np.sqrt(((data[slots] - ask) ** 2).sum(axis=1))
                    near = np.flatnonzero(far <= bound)
                    if len(near):
                        best += [(far[i], v) for i in near for v in ids[slots[i]] if v != own]
                        best = heapq.nsmallest(k, best)
                        if len(best) == k:
                            bound = min(bound, best[-1][0])
                out += [(own, v, float(d)) for d, v in best]
        return pa.table({"query_id": pa.array([o[0] for o in out], pa.int64()),
                         "vec_id": pa.array([o[1] for o in out], pa.int64()),
                         "score": pa.array([o[2] for o in out], pa.float64())})

    def searched(asks: DataFrame) -> DataFrame:
        return asks.groupBy("cell").cogroup(indexed.groupBy("cell")).applyInArrow(search, found)

    home = materialize(searched(asked.withColumn("bound", F.lit(float("inf")))), "vector-home")
    bounds = home.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.max("score")).otherwise(float("inf")).alias("bound"))

    def boxes(batches):
        for batch in batches:
            points = _vectors(batch.column("vector"), width) @ directions
            cell = batch.column("cell").to_numpy()
            for c in np.unique(cell):
                own = points[cell == c]
                yield pa.RecordBatch.from_pydict(
                    {"cell": pa.array([c], pa.int32()), "low": [own.min(axis=0).tolist()],
                     "high": [own.max(axis=0).tolist()]})

    edge = lambda f, c: [f(F.col(c)[i]).alias(f"{c}{i}") for i in range(DIRECTIONS)]
    outline = (indexed.select("vector", "cell").mapInArrow(boxes, "cell int, low array<double>, high array<double>")
               .groupBy("cell").agg(*edge(F.min, "low"), *edge(F.max, "high")).orderBy("cell").toArrow())
    numbers = outline.column("cell").to_numpy()
    low = np.array([outline.column(f"low{i}").to_numpy() for i in range(DIRECTIONS)]).T
    high = np.array([outline.column(f"high{i}").to_numpy() for i in range(DIRECTIONS)]).T

    def visit(batches):
        for batch in batches:
            points = _vectors(batch.column("vector"), width) @ directions
            bound = batch.column("bound").to_numpy()
            homes = batch.column("cell").to_numpy()
            for i, (point, limit, own) in enumerate(zip(points, bound, homes)):
                gap = np.maximum(0, np.maximum(low - point, point - high))
                to = numbers[((gap ** 2).sum(axis=1) <= reach * limit ** 2) & (numbers != own)]
                if len(to):
                    again = batch.slice(i, 1).take(pa.array(np.zeros(len(to), np.int64)))
                    yield again.set_column(again.schema.get_field_index("cell"), "cell",
                                           pa.array(to.astype(np.int32)))

    more = (asked.join(bounds, "query_id", "left").fillna(float("inf"), ["bound"])
            .mapInArrow(visit, "query_id long, vector array<double>, cell int, bound double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (home.unionByName(searched(more)).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
