"""K-means over a vector file: most vectors are assigned by a compressed copy of a few bits a component.

Each component is filed in one of 16 cells, which hold about equally many
vectors.  For every cell and centroid a table tells the least and greatest
squared distance along that component; their sums bound a vector's distance to
each centroid.  The full vector is fetched only where these bounds leave more
than one centroid possible, or where it moves to another cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from sunledger.llm.storage import located, shared_folder, stored

CELLS = 16
GREATEST = 1 << 27  # squared distances of up to 128 components then fit 64 bits
NEAR_ROWS = 64


@dataclass(frozen=True)
class Grid:
    """The cells of every component: ``cuts`` begin all cells but the first; ``low`` and ``high`` are their ends."""

    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Two cells a byte for each vector; an odd number of components gets a further cell 0."""
        found = np.zeros((len(vectors), len(self.cuts) + len(self.cuts) % 2), np.uint8)
        for i, cuts in enumerate(self.cuts):
            found[:, i] = np.searchsorted(cuts, vectors[:, i], side="right")
        return found[:, ::2] | found[:, 1::2] << 4

    def bounds(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by byte of a vector's cells, by the byte's value and by centroid."""
        points = centroids.T[:, None, :]
        low, high = self.low[:, :, None], self.high[:, :, None]
        least = np.maximum(np.maximum(low - points, points - high), 0) ** 2
        most = np.maximum(abs(points - low), abs(high - points)) ** 2
        return tuple(_by_byte(table) for table in (least, most))


def _by_byte(table: np.ndarray) -> np.ndarray:
    if len(table) % 2:
        table = np.concatenate((table, np.zeros_like(table[:1])))
    return (table[::2, None, :, :] + table[1::2, :, None, :]).reshape(len(table) // 2, CELLS * CELLS, -1)


def fit_grid(vectors: DataFrame) -> Grid:
    """Cells of about equally many vectors for every component, from all rows of ``vector``."""
    shares = [i / CELLS for i in range(1, CELLS)]
    found = (vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
             .agg(F.min("x"), F.max("x"), F.percentile_approx("x", shares, 1000)).orderBy("at").collect())  # a row a component
    ends = np.array([r[1:3] for r in found], np.int64).reshape(-1, 2)
    if len(ends) and abs(ends).max() > GREATEST:
        raise ValueError(f"components must lie between {-GREATEST} and {GREATEST}")
    cuts = np.array([r[3] for r in found], np.int64).reshape(len(found), CELLS - 1)
    return Grid(cuts, np.hstack((ends[:, :1], cuts)), np.hstack((cuts - 1, ends[:, 1:])))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def write_vector_file(vectors: DataFrame, grid: Grid) -> DataFrame:
    """Write full vectors to shared storage; returns vec_id, each vector's ``path`` and place ``at``, and its ``cells``.

    A task that is run again writes a file of another name, so the rows that
    Spark keeps always name whole files.
    """
    folder = shared_folder(vectors.sparkSession, "vectors")
    dims = len(grid.cuts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, start = f"{folder}/{uuid.uuid4().hex}", 0
        files, place = located(path)
        with files.open_output_stream(place) as out:
            for batch in batches:
                rows = _matrix(batch["vector"], dims)
                out.write(rows.astype("<i4").tobytes())
                cells = [c.tobytes() for c in grid.cells(rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array([path] * len(rows), pa.string()), pa.array(np.arange(start, start + len(rows))),
                     pa.array(cells, pa.binary())], ["vec_id", "path", "at", "cells"])
                start += len(rows)

    schema = T.StructType([vectors.schema["vec_id"]]).add("path", "string").add("at", "long").add("cells", "binary")
    return stored(vectors.select("vec_id", "vector").mapInArrow(write, schema), "vector-cells")


def fetch(paths: pa.Array, at: np.ndarray, dims: int) -> np.ndarray:
    """Full vectors by file and place.  Vectors close together are read at once, what lies far between them is not."""
    found = np.empty((len(at), dims), np.int64)
    names = paths.dictionary_encode()
    of_file = names.indices.to_numpy()
    for i, path in enumerate(names.dictionary.to_pylist()):
        mine = np.flatnonzero(of_file == i)
        mine = mine[np.argsort(at[mine], kind="stable")]
        files, place = located(path)
        with files.open_input_file(place) as file:
            for rows in np.split(mine, np.flatnonzero(np.diff(at[mine]) > NEAR_ROWS) + 1):
                first, last = int(at[rows[0]]), int(at[rows[-1]])
                file.seek(first * dims * 4)
                block = np.frombuffer(file.read((last - first + 1) * dims * 4), "<i4").reshape(-1, dims)
                found[rows] = block[at[rows] - first]
    return found


def possible(cells: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """By vector and centroid, whether the centroid can be the nearest."""
    low = np.zeros((len(cells), least.shape[2]), np.int64)
    high = np.zeros_like(low)
    for i, values in enumerate(cells.T):
        low += least[i][values]
        high += most[i][values]
    return low <= high.min(axis=1, keepdims=True)


def assign(filed: DataFrame, grid: Grid, centroids: np.ndarray) -> DataFrame:
    """Give every vector its nearest centroid in ``cluster``, of equally near ones the first; ``before`` is its last one."""
    dims = len(grid.cuts)
    least, most = grid.bounds(centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            open_ones = possible(cells, least, most)
            cluster = open_ones.argmax(axis=1)
            unsure = np.flatnonzero(open_ones.sum(axis=1) > 1)
            if len(unsure):
                full = fetch(batch["path"].take(pa.array(unsure)), batch["at"].to_numpy()[unsure], dims)
                distance = np.full((len(unsure), len(centroids)), np.iinfo(np.int64).max)
                for i, centroid in enumerate(centroids):
                    asked = open_ones[unsure, i]
                    distance[asked, i] = ((full[asked] - centroid) ** 2).sum(axis=1)
                cluster[unsure] = distance.argmin(axis=1)
            columns = [batch[c] for c in ("vec_id", "path", "at", "cells")]
            yield pa.RecordBatch.from_arrays([*columns, batch["cluster"], pa.array(cluster.astype(np.int32))],
                                             ["vec_id", "path", "at", "cells", "before", "cluster"])

    schema = T.StructType(filed.select("vec_id", "path", "at", "cells").schema.fields).add("before", "integer").add("cluster", "integer")
    return stored(filed.mapInArrow(nearest, schema), "vector-clusters")


def moved_sums(assigned: DataFrame, dims: int, k: int) -> DataFrame:
    """What each cluster gains and loses by the vectors that changed cluster: their number and componentwise sums."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            full = fetch(batch["path"], batch["at"].to_numpy(), dims)
            counted = np.hstack((np.ones((len(full), 1), np.int64), full))
            now, before = batch["cluster"].to_numpy(), batch["before"].fill_null(-1).to_numpy()
            for i in range(k):
                totals[i] += counted[now == i].sum(axis=0) - counted[before == i].sum(axis=0)
        cluster, at = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(at), pa.array(totals.ravel())], ["cluster", "at", "total"])

    moved = assigned.filter("not (before <=> cluster)").select("path", "at", "before", "cluster")
    partial = moved.mapInArrow(add, "cluster long, at long, total long")
    return partial.groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def cluster_vectors(vectors: DataFrame, starts: Sequence[Sequence[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Cluster whole-number vectors, all of one length, around the centroids that ``rounds`` rounds make of ``starts``.

    Each round assigns every row of ``vectors`` (vec_id, vector) to its nearest
    centroid by squared Euclidean distance, the first of equally near ones, and
    moves each centroid to the floor of its vectors' mean.  One without vectors
    stays.  A last assignment follows.  All sums are exact.

    Returns ``vec_id``, ``cluster`` (a centroid's number) and ``distance``
    (squared) for every row, and the centroids.  Ids may repeat or be null;
    further columns are left out.  Components beyond 2**27 raise an error, as
    their distances may not fit 64 bits.  Without vectors, nothing is returned.
    """
    centroids = np.array(starts, np.int64)
    grid = fit_grid(vectors)
    if not len(grid.cuts):
        empty = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0)
        return empty, centroids.tolist()
    k, dims = centroids.shape
    filed = write_vector_file(vectors, grid)
    assigned = filed.withColumn("cluster", F.lit(None).cast("int"))
    totals = [[0] * (dims + 1) for _ in range(k)]
    for _ in range(rounds):
        assigned = assign(assigned, grid, centroids)
        for cluster, at, total in moved_sums(assigned, dims, k).collect():  # a number a component and cluster
            totals[cluster][at] += int(total)
        centroids = np.array([[x // n for x in sums] if n else old for (n, *sums), old in zip(totals, centroids.tolist())], np.int64)
    assigned = assign(assigned, grid, centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = fetch(batch["path"], batch["at"].to_numpy(), dims)
            distance = ((full - centroids[batch["cluster"].to_numpy()]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array(distance)], ["vec_id", "cluster", "distance"])

    schema = T.StructType([assigned.schema["vec_id"]]).add("cluster", "integer").add("distance", "long")
    return stored(assigned.select("vec_id", "path", "at", "cluster").mapInArrow(measure, schema), "vector-distances"), centroids.tolist()
