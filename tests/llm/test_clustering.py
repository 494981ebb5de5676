"""Test k-means on synthetic vectors against a pure-Python reference using exact integers."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import queries
from halfstar.llm.clustering import KMeans
from halfstar.llm.subvectors import SubvectorEncoding
from tests.llm.corpora import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_dataframe,
    collect_tuples,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def reference_kmeans(rows, kmeans):
    """Return ``(vec_id, cluster, distance)`` for every valid row, and the final centroids."""

    def is_valid(vector):
        is_complete = (
            vector is not None
            and len(vector) == kmeans.dimensions
            and None not in vector
        )
        return is_complete and all(map(math.isfinite, vector))

    def hash_sort_key(row):
        hash_input = f"{kmeans.seed}:{row[0]}".encode()
        return row[0] is None, hashlib.sha256(hash_input).hexdigest(), row[1]

    def find_nearest_centroid(point):
        distances = (
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        )
        return min(
            (distance, cluster_id) for cluster_id, distance in enumerate(distances)
        )[::-1]

    valid_rows = sorted((row for row in rows if is_valid(row[1])), key=hash_sort_key)
    points = [
        [math.floor(kmeans.scale * x) for x in vector] for _, vector in valid_rows
    ]
    centroids = points[: kmeans.k]
    for _ in range(kmeans.rounds):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[find_nearest_centroid(point)[0]].append(point)
        means = [
            [sum(column) // len(cluster) for column in zip(*cluster)]
            for cluster in clusters
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return [
        (row[0], *find_nearest_centroid(point))
        for row, point in zip(valid_rows, points)
    ], centroids


def assert_matches_reference(spark, rows, kmeans, n_partitions=3):
    df = create_dataframe(spark, rows, SCHEMA).repartition(n_partitions)
    model = kmeans.fit(df)
    expected, centroids = reference_kmeans(rows, kmeans)
    assert model.centroids.tolist() == centroids
    cluster_distances = [
        [row[2] for row in expected if row[1] == n] for n in range(len(centroids))
    ]
    assert (model.sizes, model.inertias) == (
        [*map(len, cluster_distances)],
        [*map(sum, cluster_distances)],
    )
    expected_bigint = [
        (*row[:2], row[2] if row[2] < 2**63 else None) for row in expected
    ]
    assert_rows_equal(model.assign(df).drop("embedding"), expected_bigint)
    return model


def generate_embedding_rows(count, dimensions):
    rng = random.Random(count)
    return [(n, [rng.gauss(n % 3, 1) for _ in range(dimensions)]) for n in range(count)]


@pytest.mark.parametrize("block_width", [1, 2, 3, 9])
def test_matches_reference_for_any_block_width(spark, block_width):
    kmeans = KMeans(k=5, dimensions=7, rounds=3, scale=4, block_width=block_width)
    assert_matches_reference(spark, generate_embedding_rows(300, 7), kmeans)


def test_clustering_query_matches_sql(spark, medium):
    clusters = queries.centroid_clustering(spark, medium)
    assert_matches_sql(clusters, medium, queries.CLUSTERS_AFTER_TEN_ROUNDS_SQL)


def test_drops_invalid_vectors_and_keeps_null_ids_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        *generate_embedding_rows(3, 2),
        *[(7, [-0.0004, 2.0])] * 40,
    ]
    rows += [
        (None, [5.0, 5.0]),
        (None, [4.0, 5.0]),
        (1, [-9.0, 0.0]),
        (-(2**63), [0.0, -0.0]),
    ]
    model = assert_matches_reference(spark, rows, KMeans(k=46, dimensions=2, rounds=2))
    assert sum(model.sizes) == 47 and model.sizes.count(0) == 39


def test_ties_resolve_to_first_centroid_with_large_k(spark):
    rows = [(n, [float(n % 70), 0.0]) for n in range(210)]
    assert_matches_reference(
        spark, rows, KMeans(k=130, dimensions=2, rounds=1, scale=1)
    )


def test_large_components_do_not_lose_precision(spark):
    rows = [
        (1, [3e12, 1.0]),
        (2, [3e12, 2.0]),
        (3, [-3e12, 0.0]),
        (4, [0.0, 0.0]),
        (5, [1.0, 1.0]),
    ]
    model = assert_matches_reference(spark, rows, KMeans(k=2, dimensions=2))
    assert_rows_equal(spark.range(1).select(model.inertia()), [(None,)])


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark, medium, tmp_path):
    assert (
        assert_matches_reference(
            spark, generate_embedding_rows(3, 4), KMeans(dimensions=4), 6
        ).sizes
        == [1] * 3
    )
    queries.read_embeddings(spark, medium).limit(0).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.centroid_clustering(spark, str(tmp_path)).collect() == []


def test_assign_preserves_extra_columns_and_overwrites_output_columns(spark):
    df = create_dataframe(spark, generate_embedding_rows(20, 2), SCHEMA)
    conflicting_df = add_conflicting_columns(df).selectExpr(
        "*", "'x' AS Cluster", "1 AS nearest"
    )
    model = KMeans(k=3, dimensions=2, rounds=1).fit(conflicting_df)
    assigned_df = (
        check_and_drop_conflicting_columns(model.assign(conflicting_df))
        .filter("nearest = 1")
        .drop("nearest")
    )
    assert_rows_equal(assigned_df, collect_tuples(model.assign(df)))


@pytest.mark.parametrize("largest", [3, 127, 128, 2**15, 2**62])
def test_page_serialization_round_trip(largest):
    vectors = np.random.default_rng(0).choice([-largest, 0, 1, largest], (500, 5))
    encoding = SubvectorEncoding(dimensions=5, scale=1, block_width=2)
    page = encoding.restore(next(encoding.pages(pa.array(vectors.tolist()))).to_row())
    assert [len(entries) for entries in page.dictionaries] == [16, 16, 4]
    decoded = np.hstack(
        [entries[codes] for entries, codes in zip(page.dictionaries, page.codes)]
    )
    assert np.array_equal(decoded, vectors)
