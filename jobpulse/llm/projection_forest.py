"""Nearest neighbours among embeddings, found through a forest of random-projection trees.

Each tree halves a sample of the vectors again and again by the plane between
two of them.  Every vector is then filed under one leaf of each tree.  A search
visits leaves in the order in which their planes keep them from the query, in
all trees through one priority queue, until the planes are further away than
near neighbours can be expected; what lies in those leaves is compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.storage import store
from jobpulse.llm.vectors import as_matrix, common_length, finite_vectors

#: Trees are grown, and search radii estimated, from about this many vectors at most.
SAMPLE_ROWS = 50_000

#: Vectors of one leaf that a task compares at a time; larger leaves are split.
CELL_ROWS = 8_192

_PAIRS = 2_000_000


@dataclass
class Forest:
    """Trees over vectors: node ``i`` asks on which side of its plane a vector lies.

    ``children[i]`` are the nodes behind and before the plane, ``-1 - leaf`` for a leaf.
    """

    planes: list[np.ndarray] = field(default_factory=list)
    offsets: list[float] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, sample: np.ndarray, leaf_rows: float, random: np.random.Generator) -> None:
        """Add a tree whose leaves hold at most ``leaf_rows`` of the sample."""
        self.roots.append(len(self.planes) if len(sample) > leaf_rows else -1 - self.leaves)
        todo = [(np.arange(len(sample)), None, 0)]
        while todo:
            rows, above, side = todo.pop()
            plane = self._plane(sample[rows], random) if len(rows) > leaf_rows else None
            if plane is None:
                place, self.leaves = -1 - self.leaves, self.leaves + 1
            else:
                direction, offset = plane
                place = len(self.planes)
                self.planes.append(direction)
                self.offsets.append(offset)
                self.children.append([0, 0])
                before = sample[rows] @ direction > offset
                todo += [(rows[~before], place, 0), (rows[before], place, 1)]
            if above is None:
                self.roots[-1] = place
            else:
                self.children[above][side] = place

    @staticmethod
    def _plane(rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, float] | None:
        """A plane across the line between two rows, with half of all rows on either side."""
        for _ in range(8):
            a, b = rows[random.choice(len(rows), 2, replace=False)]
            if length := np.linalg.norm(a - b):
                direction = (a - b) / length
                along = rows @ direction
                offset = float(np.median(along))
                if (along > offset).any():
                    return direction, offset
        return None

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (row) in each tree (column)."""
        found = np.empty((len(vectors), len(self.roots)), np.int32)
        planes, offsets, children = np.array(self.planes), np.array(self.offsets), np.array(self.children)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while len(inside := np.flatnonzero(at >= 0)):
                node = at[inside]
                before = np.einsum("ij,ij->i", vectors[inside], planes[node]) > offsets[node]
                at[inside] = children[node, before.astype(int)]
            found[:, tree] = -1 - at
        return found

    def near(self, distances: np.ndarray, limit: float) -> list[int]:
        """Leaves of all trees for a vector with these signed ``distances`` from the planes, nearest first.

        A leaf is as far as the squared distances add up from those planes
        behind which it lies; leaves further than ``limit`` are left out.
        """
        queue, found = [(0.0, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue:
            far, node = heapq.heappop(queue)
            while node >= 0:
                distance = float(distances[node])
                behind = far + distance * distance
                if behind <= limit:
                    heapq.heappush(queue, (behind, self.children[node][distance <= 0]))
                node = self.children[node][distance > 0]
            found.append(-1 - node)
        return found


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    id_column: str,
    column: str,
    k: int = 10,
    trees: int = 4,
    leaf_rows: int = 256,
    reach: float = 1.2,
) -> DataFrame:
    """For each query the ``k`` rows at the smallest Euclidean distance, without the query's own id.

    Gives ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, its
    exact distance; equal distances rank by id.  A neighbour can be missed if
    planes keep it from the query in every tree: with ``reach`` 1 about one in
    twenty, fewer with more.  Vectors that are null, empty, all zeros, hold a
    null or non-finite entry or have another length than most take no part.
    Copies of a vector are searched once, and of each vector's ids only the
    ``k + 1`` smallest can ever be among the nearest.
    """
    found = _distinct_vectors(rows, id_column, column, k + 1)
    length = common_length(found, "vector")
    found = found.where(F.size("vector") == length)
    total = found.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    drawn = found.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toArrow()
    random = np.random.default_rng(total)
    sample = random.permutation(as_matrix(drawn["vector"].combine_chunks()))
    forest = Forest()
    for _ in range(trees):
        forest.grow(sample, max(8, leaf_rows * len(sample) / max(total, 1)), random)

    filed = store(found.withColumn("leaf", F.explode(_leaves_of(forest)("vector"))), "filed-vectors")
    cells = _cells(filed)
    usable = _usable(queries, column).where(F.size(column) == length)
    asked = usable.select(F.col(column).alias("vector")).distinct().withColumn("query", F.monotonically_increasing_id())
    asked = store(asked, "query-vectors")
    visits = _visits(asked, forest, sample[: max(total // 10, 1)], k + 1, reach)
    visits = visits.join(F.broadcast(cells), "leaf").withColumn("cell", F.explode(F.sequence("first_cell", F.expr("first_cell + cells - 1"))))
    nobody = F.array().cast(filed.schema["ids"].dataType)
    visits = visits.select("cell", "query", "radius", "vector", nobody.alias("ids"))
    own_cell = F.col("first_cell") + F.pmod(F.xxhash64("vector"), F.col("cells"))
    filed = filed.join(F.broadcast(cells), "leaf").select(
        own_cell.alias("cell"), F.lit(None).cast("long").alias("query"), F.lit(None).cast("double").alias("radius"), "vector", "ids"
    )
    id_type = rows.schema[id_column].dataType.simpleString()
    together = filed.unionByName(visits).repartition("cell").sortWithinPartitions("cell", F.col("query").asc_nulls_first())
    hits = together.mapInArrow(_compared(k + 1), f"query long, score double, ids array<{id_type}>")
    hits = hits.select("query", F.explode("ids").alias("id"), "score").groupBy("query", "id").agg(F.min("score").alias("score"))
    best = F.slice(F.array_sort(F.collect_list(F.struct("score", "id"))), 1, k + 1)
    ranked = hits.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))).where(F.col("place") <= k + 1)
    nearest = ranked.groupBy("query").agg(best.alias("nearest")).join(asked, "query").select("vector", "nearest")
    everyone = usable.select(F.col(id_column).alias("query_id"), F.col(column).alias("vector")).distinct()
    others = F.slice(F.filter("nearest", lambda hit: hit["id"] != F.col("query_id")), 1, k)
    ranks = everyone.join(nearest, "vector").select("query_id", F.posexplode(others).alias("place", "hit"))
    return ranks.select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(id_column), F.col("hit.score").alias("score"))


def _usable(rows: DataFrame, column: str) -> DataFrame:
    return finite_vectors(rows, column).where(F.exists(column, lambda x: x != 0))


def _distinct_vectors(rows: DataFrame, id_column: str, column: str, most_ids: int) -> DataFrame:
    """Each vector once, with its smallest ``ids``."""
    usable = _usable(rows, column).select(F.col(column).alias("vector"), F.col(id_column).alias("id"))
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    smallest = usable.withColumn("place", place).where(F.col("place") <= most_ids)
    return store(smallest.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "vectors")


def _leaves_of(forest: Forest):
    @F.arrow_udf("array<int>")
    def leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(list(forest.file(as_matrix(vectors))), pa.list_(pa.int32()))

    return leaves


def _cells(filed: DataFrame) -> DataFrame:
    """For each leaf the number of its first cell and how many it is split into.

    There are at most as many leaves as sampled vectors in all trees together.
    """
    counts = filed.groupBy("leaf").count().withColumn("cells", F.ceil(F.col("count") / CELL_ROWS).cast("long")).toPandas().sort_values("leaf")
    counts["first_cell"] = counts["cells"].cumsum() - counts["cells"]
    return filed.sparkSession.createDataFrame(counts[["leaf", "first_cell", "cells"]], "leaf int, first_cell long, cells long")


def _visits(asked: DataFrame, forest: Forest, sample: np.ndarray, k: int, reach: float) -> DataFrame:
    """The leaves in which to look for each query, and a radius that holds its ``k`` nearest rows.

    The radius is the distance of the ``k``-th nearest vector of a sample.  A
    neighbour so far away lies, along any one direction, a square root of the
    number of dimensions nearer on average; ``reach`` scales the square of that.
    """
    squares, dimensions = (sample**2).sum(axis=1), sample.shape[1]
    planes, offsets = np.array(forest.planes).reshape(len(forest.planes), dimensions), np.array(forest.offsets)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                vectors = as_matrix(part["vector"])
                radii = np.full(len(vectors), np.inf)
                if len(sample) >= k:
                    apart = squares - 2 * vectors @ sample.T + (vectors**2).sum(axis=1)[:, None]
                    radii = np.sqrt(np.maximum(np.partition(apart, k - 1)[:, k - 1], 0))
                found = [forest.near(d, reach * r * r / dimensions) for d, r in zip(vectors @ planes.T - offsets, radii, strict=True)]
                row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                columns = [part["query"].take(pa.array(row)), part["vector"].take(pa.array(row)), pa.array(radii[row]), pa.array(np.concatenate(found), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["query", "vector", "radius", "leaf"])

    vector_type = asked.schema["vector"].dataType.simpleString()
    return asked.select("query", "vector").mapInArrow(search, f"query long, vector {vector_type}, radius double, leaf int")


def _compared(k: int):
    """Compare the queries of each cell with its vectors; the vectors come first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, vectors, ids = None, [], []
        for batch in batches:
            cells = batch["cell"].to_numpy()
            queries = batch["query"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(queries) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)], strict=True):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if cells[start] != cell:
                    cell, vectors, ids = cells[start], [], []
                if not queries[start]:
                    vectors.append(as_matrix(part["vector"]))
                    ids.append(part["ids"])
                elif vectors:
                    if len(vectors) > 1:
                        vectors, ids = [np.concatenate(vectors)], [pa.concat_arrays(ids)]
                    step = max(1, _PAIRS // len(vectors[0]))
                    for at in range(0, part.num_rows, step):
                        yield _nearest_of_cell(part.slice(at, step), vectors[0], ids[0], k)

    return compare


def _nearest_of_cell(queries: pa.RecordBatch, vectors: np.ndarray, ids: pa.Array, k: int) -> pa.RecordBatch:
    wanted, radii = as_matrix(queries["vector"]), queries["radius"].to_numpy()
    lengths, sizes = (vectors**2).sum(axis=1), (wanted**2).sum(axis=1)
    rough = lengths - 2 * wanted @ vectors.T + sizes[:, None]
    limit = radii**2
    if len(vectors) > k:
        limit = np.minimum(limit, np.partition(rough, k - 1)[:, k - 1])
    # Rough squares are off by rounding only; what may be near enough is measured exactly.
    query, row = np.nonzero(rough <= (limit + 1e-9 * (sizes + lengths.max()))[:, None])
    score = np.sqrt(((vectors[row] - wanted[query]) ** 2).sum(axis=1))
    first = ids.flatten().take(pa.array(ids.offsets.to_numpy()[:-1][row] - ids.offsets[0].as_py())).to_numpy()
    order = np.lexsort((first, score, query))
    query, row, score = query[order], row[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    columns = [queries["query"].take(pa.array(query[kept])), pa.array(score[kept]), ids.take(pa.array(row[kept]))]
    return pa.RecordBatch.from_arrays(columns, ["query", "score", "ids"])
