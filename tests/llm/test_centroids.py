"""Clusters of embeddings against a plain version that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from compare import data_dir
from tally.llm import centroids
from tally.llm._tables import read_text_table


@pytest.mark.parametrize("low, high, count, width", [(-3, 4, 9, 3), (-500, 500, 8, 64), (-2, 3, 40, 5), (0, 1, 5, 4), (-9, 9, 1, 2)])
def test_nearest_centroid_equals_comparing_all(low, high, count, width):
    random = np.random.Generator(np.random.PCG64(count))
    middle, vectors = random.integers(low, high, (count, width)), random.integers(2 * low, 2 * high, (2000, width))
    found, distance = centroids.CentroidLists(middle).nearest(vectors)
    all_distances = ((vectors[:, None] - middle[None]) ** 2).sum(2)
    assert (found == all_distances.argmin(1)).all()
    assert (distance == all_distances.min(1)).all()


def _plain_clusters(rows: list[tuple[int, list[int]]], clusters: int, rounds: int) -> tuple[list[int], list[int], list[list[int]]]:
    first = sorted(rows, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))[:clusters]
    middle = [vector for _, vector in first]
    for left in range(rounds, -1, -1):
        distances = [[sum((a - b) ** 2 for a, b in zip(vector, centre)) for centre in middle] for _, vector in rows]
        chosen = [row.index(min(row)) for row in distances]
        for k in range(len(middle) if left else 0):
            members = [vector for (_, vector), cluster in zip(rows, chosen) if cluster == k]
            if members:
                middle[k] = [sum(values) // len(members) for values in zip(*members)]
    return chosen, list(map(min, distances)), middle


def test_embedding_clusters_equal_a_plain_version(spark):
    given = read_text_table(spark, data_dir("odd"), "embeddings").collect()
    usable = [row for row in given if row.embedding and len(row.embedding) == 64 and all(x is not None and math.isfinite(x) for x in row.embedding)]
    rows = [(row.vec_id, [math.floor(1024 * x) for x in row.embedding]) for row in usable]
    chosen, distances, middle = _plain_clusters(rows, 8, 10)
    sums = [sum(d for d, k in zip(distances, chosen) if k == cluster) for cluster in range(8)]
    digests = [hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest() for centre in middle]
    expected = [(key, k, d, sums[k], sum(distances), digests[k]) for (key, _), k, d in zip(rows, chosen, distances)]
    assert sorted(map(tuple, centroids.embedding_clusters(spark, data_dir("odd")).collect())) == sorted(expected)


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.0, 0.5], [0.0, 0.5], [3.0, -0.0001], None, [], [1.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1e30, 1.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(k, vector, "x") for k, vector in enumerate(vectors)], "vec_id long, embedding array<float>, cluster string")
    assigned, middle = centroids.cluster_vectors(table, clusters=5, rounds=2, width=2)
    rows = {row.id: (row.cluster, row.distance) for row in assigned.collect()}
    assert set(rows) == {0, 1, 2} and rows[0] == rows[1] and rows[0][1] == rows[2][1] == 0
    assert sorted(middle.tolist()) == [[0, 512], [0, 512], [3072, -1]]
    empty, _ = centroids.cluster_vectors(table.limit(0), clusters=5, rounds=2, width=2)
    assert empty.count() == 0
