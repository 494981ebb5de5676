"""Queries for generating and evaluating movie recommendations."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs.training import train_factors
from halfstar.models import recommend
from halfstar.models.factor_search import recommend_by_factors
from halfstar.models.factors import FactorModel
from halfstar.models.rules import mine_association_rules
from halfstar.plans.scratch import scratch_scope
from halfstar.queries.common import (
    REGULARIZED_FIT_CTES,
    open_output_store,
    build_sql,
    load_training_set,
)
from halfstar.sources.tables import read_table

# For a user who rated n movies, the top n + 10 candidates are enough to find ten unrated movies.
_LISTS = """
seen AS (SELECT DISTINCT user_id, movie_id FROM train),
rankings AS (
    SELECT 'effect' AS ranker, movie_id,
           row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS turn
    FROM movie_fit
    UNION ALL SELECT 'popularity', movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id)
    FROM seen GROUP BY movie_id
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY ranker, user_id ORDER BY turn)::INT AS place
    FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS turn FROM seen GROUP BY user_id)
    JOIN rankings USING (turn) ANTI JOIN seen USING (user_id, movie_id) QUALIFY place <= 10
)"""


def best_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies in each genre by regularized effect."""
    return recommend.top_movies_per_genre(load_training_set(spark, data_dir))


BEST_MOVIES_PER_GENRE_SQL = build_sql(
    """
    SELECT genre,
           row_number() OVER (
               PARTITION BY genre ORDER BY round(b_i, 9) DESC, movie_id
           )::INT AS place,
           movie_id, n_i, b_i
    FROM (SELECT DISTINCT genre, movie_id FROM train) JOIN movie_fit USING (movie_id)
    QUALIFY place <= 10
    """,
    REGULARIZED_FIT_CTES,
)


@scratch_scope()
def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return each user's top ten unrated movies by predicted rating."""
    tables = {"lists": recommend.recommend_unseen(load_training_set(spark, data_dir))}
    return (
        open_output_store(spark, out_dir, "recommendations")
        .publish(tables)
        .read("lists")
    )


RECOMMEND_UNSEEN_MOVIES_SQL = build_sql(
    """
    SELECT user_id, place, movie_id, mu + b_i + b_u AS pred
    FROM lists JOIN movie_fit USING (movie_id) JOIN user_fit USING (user_id) WHERE ranker = 'effect'
    """,
    REGULARIZED_FIT_CTES,
    _LISTS,
)


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit rate@10 and recall@10 on liked holdout movies, ranking by effect or popularity."""
    holdout = read_table(spark, data_dir, "holdout_ratings")
    return recommend.compute_hit_rates(load_training_set(spark, data_dir), holdout)


RECOMMENDATION_HIT_RATE_SQL = build_sql(
    """
    SELECT ranker, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
           avg((hits > 0)::INT) AS hit_rate, avg(hits / n_targets) AS recall
    FROM rankers LEFT JOIN (
        SELECT ranker, user_id, count(place) AS hits, count(*) AS n_targets
        FROM targets CROSS JOIN rankers LEFT JOIN lists USING (ranker, user_id, movie_id)
        GROUP BY 1, 2
    ) USING (ranker) GROUP BY ranker
    """,
    REGULARIZED_FIT_CTES,
    _LISTS,
    "rankers(ranker) AS (VALUES ('effect'), ('popularity'))",
    """targets AS (
        SELECT DISTINCT user_id, movie_id
        FROM validation ANTI JOIN seen USING (user_id, movie_id) WHERE rating >= 4
    )""",
)


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between liked movies, with their support, confidence and lift."""
    return mine_association_rules(read_table(spark, data_dir, "ratings"))


@scratch_scope()
def factor_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a latent factor model, then save and return its top ten unrated movies per user."""
    ratings = read_table(spark, data_dir, "ratings")
    store = open_output_store(spark, out_dir, "by-taste")
    model = FactorModel.load(train_factors(ratings, None, store / "model"))
    tables = {"lists": recommend_by_factors(model, ratings)}
    return (store / "recommendations").publish(tables).read("lists")
