"""Tests for interaction matrix sampling and the bipartite user-movie graph."""

from collections import Counter, defaultdict

import pytest
from halfstar.operators import graph, matrix
from halfstar.sources.tables import USER_MOVIE_KEY, read_table
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    read_pandas_table,
    collect_tuples,
)

PAIR_SCHEMA = "user_id BIGINT, movie_id BIGINT"


def load_user_movie_pairs(data_dir):
    ratings = read_pandas_table(data_dir, "ratings")
    return set(zip(ratings.user_id, ratings.movie_id))


@pytest.mark.parametrize(("n_users", "n_movies"), [(50, 5), (5000, 5000)])
def test_sample_contains_all_interactions_of_sampled_users_and_movies(
    spark, data_dir, n_users, n_movies
):
    ratings_df = read_table(spark, data_dir, "ratings")
    pairs = load_user_movie_pairs(data_dir)
    sample = sorted(
        collect_tuples(matrix.sample_interactions(ratings_df, n_users, n_movies))
    )
    users = {user for _, user, _ in sample}
    movies = {movie for _, _, rated_movies in sample for movie in rated_movies}

    assert len(users) == min(n_users, len({user for user, _ in pairs}))
    assert len(movies) == min(
        n_movies, len({movie for user, movie in pairs if user in users})
    )
    assert sample == [
        (row_no, user, sorted(movie for movie in movies if (user, movie) in pairs))
        for row_no, user in enumerate(sorted(users), 1)
    ]


def reference_k_core(pairs, min_degree):
    while True:
        user_degrees, movie_degrees = Counter(u for u, _ in pairs), Counter(
            m for _, m in pairs
        )
        remaining_pairs = {
            (u, m)
            for u, m in pairs
            if min(user_degrees[u], movie_degrees[m]) >= min_degree
        }
        if remaining_pairs == pairs:
            return [(u, m, user_degrees[u], movie_degrees[m]) for u, m in pairs]
        pairs = remaining_pairs


def test_k_core_prunes_until_convergence(spark):
    core_edges = {(user, movie) for user in (-1, -2) for movie in (0, -1)}
    chain_edges = {(n, movie) for n in range(6) for movie in (n, n + 1)}
    core_df = graph.compute_k_core(
        create_dataframe(spark, core_edges | chain_edges, PAIR_SCHEMA), 2, 2
    )
    assert_rows_equal(core_df.select(*USER_MOVIE_KEY), core_edges)


def reference_connected_components(pairs):
    component_by_node = {}
    for user, movie in pairs:
        endpoint_components = [
            component_by_node.setdefault(node, {node})
            for node in (("user", user), ("movie", movie))
        ]
        smaller, larger = sorted(endpoint_components, key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    for component in {
        id(component): component for component in component_by_node.values()
    }.values():
        movies = [entity_id for kind, entity_id in component if kind == "movie"]
        component_summary = min(movies), len(component) - len(movies), len(movies)
        yield from ((*node, *component_summary) for node in component)


def test_connected_components_span_long_chains(spark):
    edges = {(n, movie) for n in range(600) if n != 400 for movie in (n, n + 1)}
    assert_rows_equal(
        graph.components(create_dataframe(spark, edges, PAIR_SCHEMA)),
        reference_connected_components(edges),
    )


def reference_neighbours(pairs, user_count_threshold):
    users_by_movie = defaultdict(set)
    for user, movie in pairs:
        users_by_movie[movie].add(user)
    popular_movies = {
        movie: users
        for movie, users in users_by_movie.items()
        if len(users) > user_count_threshold
    }
    for movie, users in popular_movies.items():
        similarities = [
            (
                other_movie,
                len(users & other_users),
                len(users & other_users) / (len(users) * len(other_users)) ** 0.5,
            )
            for other_movie, other_users in popular_movies.items()
            if other_movie != movie and users & other_users
        ]
        similarities.sort(key=lambda entry: (-round(entry[2], 9), entry[0]))
        yield from (
            (movie, rank, *entry) for rank, entry in enumerate(similarities[:10], 1)
        )
