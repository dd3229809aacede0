"""Centroid clusters against plain Python integers. All vectors are made up."""

import hashlib
import math
import random

import pytest

from ledgerlens.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, vector string, id string, cluster string, dots long"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x", "y", "z", 3) for k, v in vectors], SCHEMA)


def plain_clusters(vectors, clusters, rounds):
    """The same clustering, with every distance computed from scratch."""
    whole = {k: [math.floor(1024 * x) for x in v] for k, v in vectors}
    first = sorted(whole, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:clusters]
    centroids = [whole[k] for k in first]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))

    def assign():
        return {k: min((apart(v, c), n) for n, c in enumerate(centroids)) for k, v in whole.items()}

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            members = [whole[k] for k, (_, cluster) in nearest.items() if cluster == n]
            if members:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    return {k: (n, d) for k, (d, n) in assign().items()}, centroids


def random_vectors(count, dimensions, seed=1):
    draw = random.Random(seed)
    # Components are sixteenths, so that float and double agree and ties occur.
    return [(k, [draw.randint(-40, 40) / 16 for _ in range(dimensions)]) for k in range(count)]


@pytest.mark.parametrize("count, dimensions, clusters, rounds", [(300, 4, 5, 10), (200, 2, 8, 3), (5, 3, 8, 10), (60, 1, 6, 40)])
def test_clusters_equal_plain_python(spark, count, dimensions, clusters, rounds):
    vectors = random_vectors(count, dimensions)
    vectors += [(count + k, vectors[0][1]) for k in range(40)]
    want, want_centroids = plain_clusters(vectors, clusters, rounds)
    found, centroids = centroid_clusters.cluster_vectors(
        table(spark, vectors), dimensions=dimensions, clusters=clusters, rounds=rounds)
    assert {x.vec_id: (x.cluster, x.distance) for x in found.collect()} == want
    assert centroids.tolist() == want_centroids


def test_unusable_vectors_are_left_out(spark):
    bad = [(90, None), (91, []), (92, [1.0]), (93, [1.0, None]), (94, [1.0, float("nan")]), (95, [float("-inf"), 1.0]),
           (96, [1.0, 2.0, 3.0])]
    found, _ = centroid_clusters.cluster_vectors(table(spark, bad + [(1, [0.5, 0.5])]), dimensions=2)
    assert [(x.vec_id, x.cluster, x.distance) for x in found.collect()] == [(1, 0, 0)]
    found, centroids = centroid_clusters.cluster_vectors(table(spark, bad), dimensions=2)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == 0 and len(centroids) == 0


def test_components_too_large_for_exact_distances_raise(spark):
    with pytest.raises(Exception, match="beyond"):
        centroid_clusters.cluster_vectors(table(spark, [(1, [1e30, 0.0])]), dimensions=2)
