"""Clustering of whole-number vectors around centroids (Lloyd's algorithm), exact to the last digit.

The nearest centroid is found by the threshold algorithm: each dimension has a sorted list of
its centroids' values, and from a vector's own value the search walks outward in all lists at once.
Every centroid that it meets is compared exactly. No centroid still unmet can be nearer than the
frontier, the sum of what each list's next value is away; the search ends when the frontier lies
strictly beyond the best distance, so that ties are all seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm._tables import free_name, read_text_table, stored

GRID = 1024
LARGEST = 1 << 27  # distances of vectors within this bound fit 64 bits at up to 128 dimensions
_FAR = np.int64(1 << 28)


class CentroidLists:
    """Centroids, and for each dimension their values in order."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        values = np.take_along_axis(centroids, self.order, 0)
        edge = np.full((1, centroids.shape[1]), 2 * _FAR)
        self.values = np.vstack((-edge, values, edge))  # beyond either end, a value further than any other

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; ties go to the smaller number."""
        count, width = self.centroids.shape
        rows, columns = len(vectors), np.arange(width)
        best, found = np.full(rows, np.iinfo(np.int64).max), np.full(rows, count)
        met = np.zeros((rows, count), bool)
        open_rows = np.arange(rows)
        # Positions in the lists, of the next value at or below and of the next above.
        below = np.stack([np.searchsorted(self.values[:, k], vectors[:, k], "right") for k in columns], 1) - 1
        above = below + 1
        while len(open_rows):
            here = vectors[open_rows]
            down, up = here - self.values[below, columns], self.values[above, columns] - here
            frontier = np.minimum(down, up)
            # A list that is used up says nothing new: all its centroids have been met.
            ended = (frontier >= _FAR).any(1)
            beyond = ended | ((np.where(frontier >= _FAR, 0, frontier) ** 2).sum(1) > best[open_rows])
            going = np.flatnonzero(~beyond)
            open_rows, below, above, here, down, up = (part[going] for part in (open_rows, below, above, here, down, up))
            take_down = down <= up
            place = np.where(take_down, below, above)
            candidates = self.order[place - 1, columns]
            fresh = np.zeros((len(open_rows), count), bool)
            np.put_along_axis(fresh, candidates, True, 1)
            fresh &= ~met[open_rows]
            met[open_rows] |= fresh
            for centroid in np.flatnonzero(fresh.any(0)):
                some = np.flatnonzero(fresh[:, centroid])
                distance = ((here[some] - self.centroids[centroid]) ** 2).sum(1)
                owner = open_rows[some]
                closer = (distance < best[owner]) | ((distance == best[owner]) & (centroid < found[owner]))
                best[owner[closer]], found[owner[closer]] = distance[closer], centroid
            below, above = np.where(take_down, below - 1, below), np.where(take_down, above, above + 1)
        return found, best


def _batch_vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, width)


def on_grid(vectors: DataFrame, width: int, id_column: str, vector_column: str, grid: int = GRID) -> DataFrame:
    """Rows ``id`` and ``vector`` of the usable vectors, each component x turned into floor(grid * x).

    Vectors that are null, of another length, or with a null, infinite or NaN component are left
    out. So are those with a component beyond ±``LARGEST`` on the grid, whose distances don't fit 64 bits.
    """
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * grid))
    fits = lambda x: F.coalesce(~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) * grid < LARGEST), F.lit(False))
    usable = (F.size(vector_column) == width) & F.forall(vector_column, fits)
    return vectors.where(usable).select(F.col(id_column).alias("id"), scaled.alias("vector"))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The ``clusters`` vectors with the smallest SHA-256 of "<seed>:<id>", in that order; all of them if there are fewer."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("id").cast("string")), 256)
    return np.array([row.vector for row in points.orderBy(order, "vector").limit(clusters).collect()], np.int64)


def moved_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: the floor of the mean of each centroid's vectors; a centroid without vectors stays.

    Every task sends one row for each centroid and dimension at most, whatever it reads.
    """
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, total, members = CentroidLists(centroids), np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            vectors = _batch_vectors(batch, width)
            cluster, _ = lists.nearest(vectors)
            members += np.bincount(cluster, minlength=count)
            for k in np.unique(cluster):
                total[k] += vectors[cluster == k].sum(0)
        filled = np.flatnonzero(members)
        cells = np.repeat(filled, width), np.tile(np.arange(width), len(filled)), total[filled].ravel(), np.repeat(members[filled], width)
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in cells], ["cluster", "dimension", "total", "members"])

    cells = points.select("vector").mapInArrow(sums, "cluster long, dimension long, total long, members long")
    # Sums over all tasks are exact decimals, so that no table is too large for them.
    exact = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in ("total", "members")]
    moved = centroids.copy()
    for row in cells.groupBy("cluster", "dimension").agg(*exact).collect():
        moved[row.cluster, row.dimension] = int(row.total) // int(row.members)
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, seed: int = 3,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's ``id``, ``cluster`` and squared ``distance``, and the final centroids.

    Repeated rows count each time. A null id is allowed. An empty table has no centroids
    and gives no rows.
    """
    points = stored(on_grid(vectors, width, id_column, vector_column), "grid-vectors")
    centroids = first_centroids(points, clusters, seed).reshape(-1, width)
    if not len(centroids):
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved_centroids(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = CentroidLists(centroids)
        for batch in batches:
            cluster, distance = lists.nearest(_batch_vectors(batch, width))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    return points.mapInArrow(assign, f"id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, how tight each cluster is, and a checksum of its centroid."""
    embeddings = read_text_table(spark, tables_dir, "embeddings")
    assigned, centroids = cluster_vectors(embeddings)
    assigned = stored(assigned, "clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    checksums = [(k, ",".join(map(str, centroid))) for k, centroid in enumerate(centroids.tolist())]
    described = spark.createDataFrame(checksums, "cluster int, components string")
    # One row for each cluster, so these tables are small whatever the number of vectors.
    inertia = inertia.withColumn("inertia", F.lit(sum(row.cluster_inertia for row in inertia.collect())).cast("long"))
    clusters = inertia.join(F.broadcast(described), "cluster")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
