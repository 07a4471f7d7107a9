"""Exact nearest neighbors of many vectors at once, by pivots and the triangle inequality.

1. Pivots are drawn from the training vectors, as many as the square root of their number, and every vector
   joins the cell of its nearest pivot. Dense regions so get more pivots, and no cell holds much more than others.
2. Each distinct query vector first searches its own cell. Its k-th best distance bounds all further search.
3. The distances to the pivots tell how near a cell's points can be at best; only cells that can hold a point
   within the bound are searched as well, and the best of all cells are merged.

The result equals a full scan, ties included, for any number of dimensions and any size of the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import work_dir

# Pairs compared by one group of queries and points, and at once.
GROUP_PAIRS = 100_000_000
BLOCK_PAIRS = 1_000_000
# Bounds are widened by this share, far more than rounding can change them.
MARGIN = 1e-9


def vectors_of(column: pa.Array) -> np.ndarray:
    """The rows of a list column without nulls as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of a to every row of b, squares added in the order of the columns."""
    total = np.zeros((len(a), len(b)))
    for j in range(a.shape[1]):
        gap = a[:, j, None] - b[None, :, j]
        total += gap * gap
    return np.sqrt(total)


def blocks(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a block has at most BLOCK_PAIRS pairs with ``columns`` others."""
    for batch in batches:
        step = max(1, BLOCK_PAIRS // max(1, columns))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


class Cells:
    """The pivots, and how near and far the points of each one's cell are from it."""

    def __init__(self, pivots: np.ndarray, near: np.ndarray, far: np.ndarray):
        self.pivots, self.near, self.far = pivots, near, far

    def reachable(self, queries: np.ndarray, own: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For every query the cells, besides its own, that can hold a point within its bound."""
        to_pivot = distances(queries, self.pivots)
        to_own = to_pivot[np.arange(len(queries)), own][:, None]
        bound = (bound * (1 + MARGIN) + MARGIN)[:, None]
        within = (to_pivot - self.far <= bound) & (self.near - to_pivot <= bound)
        # A cell's points are nearer to its pivot than to the query's: they lie beyond the plane halfway between.
        apart = distances(self.pivots[own], self.pivots)
        within &= (to_pivot - to_own) * (to_pivot + to_own) <= 2 * apart * bound
        within[np.arange(len(queries)), own] = False
        return within


def _search(asked: DataFrame, points: DataFrame, keep: int) -> DataFrame:
    """For queries (``q, vector, cell, bound``) the best points of the cell: ``q, best``, at most ``keep`` within the bound."""
    sizes = asked.groupBy("cell").agg(F.count(F.lit(1)).alias("asked")).join(points.groupBy("cell").agg(F.count(F.lit(1)).alias("points")), "cell")
    parts = sizes.select("cell", F.ceil(F.col("asked") * F.col("points") / GROUP_PAIRS).cast("int").alias("parts"))
    asked = asked.join(parts, "cell").select("q", "vector", "bound", "cell", F.pmod("q", "parts").cast("int").alias("part"))
    points = points.join(parts, "cell").select("id", "label", "vector", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    entry = points.select(F.struct(F.lit(0.0).alias("distance"), "id", "label").alias("entry")).schema["entry"].dataType.simpleString()

    def best_of(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id").combine_chunks()
        queries, lists, counts = left.column("q").combine_chunks(), [], []
        if right.num_rows and left.num_rows:
            known = vectors_of(right.column("vector").combine_chunks())
            asked_for, bounds = vectors_of(left.column("vector").combine_chunks()), left.column("bound").to_numpy()
            step = max(1, BLOCK_PAIRS // len(known))
            for start in range(0, len(asked_for), step):
                found = distances(asked_for[start : start + step], known)
                # Points are in the order of their ids, so a stable sort settles ties.
                order = np.argsort(found, axis=1, kind="stable")[:, :keep]
                found = np.take_along_axis(found, order, axis=1)
                good = found <= bounds[start : start + step, None]
                lists.append((found[good], order[good]))
                counts.append(good.sum(axis=1))
        ends = np.cumsum(np.concatenate([[0], *counts])) if counts else np.zeros(left.num_rows + 1)
        far = np.concatenate([np.zeros(0), *[x for x, _ in lists]])
        at = pa.array(np.concatenate([np.zeros(0, np.int64), *[x for _, x in lists]]))
        values = [pa.array(far), *[right.column(name).combine_chunks().take(at) for name in ("id", "label")]]
        best = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, ["distance", "id", "label"]))
        return pa.table({"q": queries, "best": best})

    return asked.groupBy("cell", "part").cogroup(points.groupBy("cell", "part")).applyInArrow(best_of, f"q bigint, best array<{entry}>")


def nearest_vectors(
    queries: DataFrame, train: DataFrame, k: int, query_id: str, train_id: str, label: str, vector: str = "vector", exclude_self: bool = False, approximate: bool = False
) -> DataFrame:
    """The ``k`` nearest training rows of every query: ``query_id, rank, train_id, label, distance``.

    ``vector`` is an array of doubles, equally long everywhere and without nulls. Ties go to the smaller training
    id; with fewer than ``k`` training rows all are returned. With ``exclude_self`` a query never takes the
    training row with its own id. With ``approximate`` a query that finds ``k`` rows in its own cell stops there.
    """
    work_dir(queries.sparkSession)
    keep = k + int(exclude_self)
    # Of equal vectors only the smallest ids can be chosen.
    equal = Window.partitionBy("vector").orderBy("id")
    known = train.select(F.col(train_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    known = known.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= keep).checkpoint()
    first = known.where("copy = 1").select("vector")
    pivots = np.array([r.vector for r in first.orderBy(F.xxhash64("vector"), "vector").limit(int(np.ceil(np.sqrt(first.count())))).collect()])
    searched = queries.select(F.col(query_id).alias("query"), F.col(vector).alias("vector"))
    kinds = {name: known.schema[name].dataType.simpleString() for name in ("id", "label")}
    if not len(pivots):
        return searched.limit(0).select(F.col("query").alias(query_id), *[F.lit(None).cast(t).alias(n) for n, t in (("rank", "int"), (train_id, kinds["id"]), (label, kinds["label"]), ("distance", "double"))])

    def into_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, len(pivots)):
            found = distances(vectors_of(batch.column("vector")), pivots)
            cell = found.argmin(axis=1)
            columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(found[np.arange(len(cell)), cell])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "reach"])

    def placed(df: DataFrame) -> DataFrame:
        return df.mapInArrow(into_cells, ", ".join(f"`{n}` {t}" for n, t in df.dtypes) + ", cell int, reach double").checkpoint()

    points = placed(known.select("id", "label", "vector"))
    # One row for each pivot.
    near, far = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    for row in points.groupBy("cell").agg(F.min("reach").alias("near"), F.max("reach").alias("far")).collect():
        near[row.cell], far[row.cell] = row.near, row.far
    cells = Cells(pivots, near, far)

    asked = placed(searched.select("vector").distinct().withColumn("q", F.monotonically_increasing_id()))
    own = _search(asked.withColumn("bound", F.lit(float("inf"))), points, keep).checkpoint()
    bound = F.when(F.size("best") >= keep, F.element_at("best", -1)["distance"]).otherwise(float("inf"))
    onward = asked.join(own.withColumn("bound", bound).select("q", "bound"), "q").select("q", "vector", "cell", "bound")

    def to_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, len(pivots)):
            q, vector, cell, most = (batch.column(name) for name in ("q", "vector", "cell", "bound"))
            query, other = np.nonzero(cells.reachable(vectors_of(vector), cell.to_numpy(), most.to_numpy()))
            at = pa.array(query)
            yield pa.RecordBatch.from_arrays([q.take(at), vector.take(at), pa.array(other, pa.int32()), most.take(at)], ["q", "vector", "cell", "bound"])

    if approximate:
        onward = onward.where(F.col("bound") == float("inf"))
    others = onward.mapInArrow(to_others, "q bigint, vector array<double>, cell int, bound double").checkpoint()
    merged = own.union(_search(others, points, keep)).groupBy("q").agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, keep).alias("best"))
    found = searched.join(asked.select("q", F.col("vector").alias("_vector")), F.col("vector") == F.col("_vector")).join(merged, "q")
    best = F.filter("best", lambda b: b["id"] != F.col("query")) if exclude_self else F.col("best")
    ranked = found.select("query", F.posexplode(F.slice(best, 1, k)).alias("at", "b"))
    return ranked.select(F.col("query").alias(query_id), (F.col("at") + 1).alias("rank"), F.col("b.id").alias(train_id), F.col("b.label").alias(label), "b.distance")
