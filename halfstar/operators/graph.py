"""K-core and connected components of the bipartite user-movie rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.plans.joins import lookup, union_with_label
from halfstar.plans.scratch import Scratch, materialize, save_scratch
from halfstar.sources.tables import USER_MOVIE_KEY


def compute_k_core(
    ratings: DataFrame, min_movies: int = 20, min_users: int = 20
) -> DataFrame:
    """Return the largest set of user-movie pairs that meets both minimum degrees.

    Every user in the result has at least ``min_movies`` movies and every movie has at least
    ``min_users`` users; each pair includes both counts. Low-degree users and movies are pruned
    alternately until convergence, and each step reads only the output of the previous one.
    """

    def prune(pairs: Scratch, key: str, degree_col: str, min_degree: int) -> Scratch:
        eligible = (
            pairs.rows.groupBy(key)
            .agg(F.count("*").alias(degree_col))
            .filter(F.col(degree_col) >= min_degree)
        )
        remaining = save_scratch(
            lookup(pairs.rows.drop(degree_col), eligible, key, "inner")
        )
        pairs.discard()
        return remaining

    pairs = save_scratch(ratings.select(*USER_MOVIE_KEY).distinct())
    while True:
        user_pruned = prune(pairs, "user_id", "user_movies", min_movies)
        pairs = prune(user_pruned, "movie_id", "movie_users", min_users)
        if pairs.count == user_pruned.count:
            return pairs.rows


def components(ratings: DataFrame) -> DataFrame:
    """Label every user and movie with its component's minimum movie id and user and movie counts.

    Each user is first contracted into the lowest movie id they rated, leaving a movie-only graph.
    """
    user_nodes = materialize(
        ratings.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    edges = lookup(ratings, user_nodes, "user_id").selectExpr(
        "node AS a", "movie_id AS b"
    )
    roots = connected_components(edges.distinct())

    users_per_node = user_nodes.groupBy("node").count()
    component_stats = (
        roots.join(users_per_node, "node", "left")
        .groupBy("root")
        .agg(
            F.min("node").alias("component_id"),
            F.sum("count").alias("n_users"),
            F.count("*").alias("n_movies"),
        )
    )
    movies = materialize(lookup(roots, component_stats, "root").drop("root"))
    users = lookup(user_nodes, movies, "node").drop("node")
    return union_with_label(
        "kind",
        movie=movies.withColumnRenamed("node", "entity_id"),
        user=users.withColumnRenamed("user_id", "entity_id"),
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to a ``root`` shared by its whole component.

    Each iteration contracts every node into the lowest-ordered node among itself and its
    neighbours. Ordering by id collapses hubs immediately. Once that stops halving the edge count,
    nodes are ordered by a hash reseeded on each iteration, which shrinks even long chains by a
    constant factor. The number of iterations is therefore logarithmic (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges = save_scratch(edge_list)
    mappings = []
    use_hash = False
    while edges.count or not mappings:
        priority = (
            F.xxhash64(F.lit(len(mappings)), "other") if use_hash else F.col("other")
        )
        adjacency = edges.rows.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        mapping = materialize(
            adjacency.groupBy("node").agg(F.min_by("other", priority).alias("root"))
        )
        mappings.append(mapping)
        relabelled = lookup(
            lookup(edges.rows, mapping.toDF("a", "x"), "a"), mapping.toDF("b", "y"), "b"
        )
        contracted = relabelled.filter("x != y").selectExpr(
            "least(x, y) AS a", "greatest(x, y) AS b"
        )
        prev_edges = edges
        edges = save_scratch(contracted.distinct())
        prev_edges.discard()
        use_hash |= 2 * edges.count > prev_edges.count

    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, roots.toDF("root", "later"), "root")
        roots = materialize(
            resolved.selectExpr("node", "coalesce(later, root) AS root")
        )
    return roots
