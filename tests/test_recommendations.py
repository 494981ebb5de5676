"""Compare recommendation lists with brute-force scoring of every user-movie pair."""

import numpy as np
import pytest
from halfstar.models.effects import TrainingSet
from halfstar.models.recommend import top_k_unrated, compute_hit_rates
from halfstar.queries.recommendations import (
    factor_recommendations,
    liked_together_rules,
)
from halfstar.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    load_valid_ratings,
    collect_tuples,
)

N_MOVIES = 400
SEEN_MOVIES_BY_USER = {
    1: [399],
    2: range(54),
    3: range(55),
    4: range(128),
    5: [movie for movie in range(N_MOVIES) if movie % 64 != 63],
    6: range(N_MOVIES),
    7: [*range(64), *range(128, 300)],
}


@pytest.mark.parametrize("k", [10, 150])
def test_top_k_unrated_finds_movies_at_any_ranking_depth(spark, k):
    pairs = [
        (user, movie)
        for user, movies in SEEN_MOVIES_BY_USER.items()
        for movie in movies
    ]
    ratings_df = create_dataframe(spark, pairs * 2, "user_id BIGINT, movie_id BIGINT")
    users_df = spark.range(9).toDF("user_id")
    movies_df = spark.range(N_MOVIES).toDF("movie_id")
    expected = [
        (user, rank, movie)
        for user, seen in SEEN_MOVIES_BY_USER.items()
        for rank, movie in enumerate(sorted(set(range(N_MOVIES)) - set(seen))[:k], 1)
    ]
    recommendations_df = top_k_unrated(users_df, ratings_df, movies_df, ["movie_id"], k)
    assert_rows_equal(
        recommendations_df.select("user_id", "place", "movie_id"), expected
    )


def test_hit_rates_match_hand_computed_values(spark):
    # Movie m has m + 1 users and its rating decreases with m, so the two rankings are opposite.
    history = [(100 + n, m, 5 - m / 2, 0) for m in range(4) for n in range(m + 1)]
    history += [(1, 3, 3.5, 0), (2, 3, 3.5, 0)]
    liked = [(1, 0, 5.0, 0), (1, 1, 4.0, 0), (2, 0, 4.5, 0)]
    ignored = [(2, 2, 3.5, 0), (2, 3, 5.0, 0), (9, 0, 5.0, 0)]
    training = TrainingSet.of(create_dataframe(spark, history, "ratings"))
    hit_rates_df = compute_hit_rates(
        training, create_dataframe(spark, liked + ignored, "ratings"), k=1
    )
    assert_rows_equal(
        hit_rates_df, [("effect", 2, 2, 1.0, 0.75), ("popularity", 2, 0, 0.0, 0.0)]
    )


def reference_association_rules(likes, min_support):
    users_by_movie = {
        movie: set(users) for movie, users in likes.groupby("movie_id").user_id
    }
    users_by_movie = {
        movie: users
        for movie, users in users_by_movie.items()
        if len(users) >= min_support
    }
    frequent_itemsets = level = {
        (movie,): users for movie, users in users_by_movie.items()
    }
    while level:
        candidates = {
            (*s, m): users & users_by_movie[m]
            for s, users in level.items()
            for m in users_by_movie
            if m > s[-1]
        }
        level = {
            itemset: users
            for itemset, users in candidates.items()
            if len(users) >= min_support
        }
        frequent_itemsets = frequent_itemsets | level
    for itemset, users in frequent_itemsets.items():
        for consequent in itemset if len(itemset) > 1 else ():
            antecedent = tuple(item for item in itemset if item != consequent)
            if (confidence := len(users) / len(frequent_itemsets[antecedent])) >= 0.5:
                lift = (
                    confidence
                    * likes.user_id.nunique()
                    / len(users_by_movie[consequent])
                )
                yield "|".join(map(str, antecedent)), consequent, len(
                    users
                ), confidence, lift


def test_association_rules_match_levelwise_reference(spark, medium):
    expected = list(
        reference_association_rules(load_valid_ratings(medium).query("rating >= 4"), 20)
    )
    assert any("|" in rule[0] for rule in expected)
    assert_rows_equal(liked_together_rules(spark, medium), expected)
