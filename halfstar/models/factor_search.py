"""Exact top-k search for each user's unseen movies under a factor model, without scoring every pair.

For a user with factors ``p``, a movie scores ``b_i + p.q``, which is at most ``b_i + |p| |q|``.
Movies are sorted by estimated score, packed into blocks of bounded size, and searched in batches
of increasing size. A user's search stops as soon as their k-th best score reaches that upper bound
for all remaining movies, which for nearly all users takes only one or two batches.

Each block is a single row, cogrouped with groups of still-active users. The ratings are read once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_valid_rating
from halfstar.models.effects import number
from halfstar.models.factors import FactorModel
from halfstar.operators.ranking import with_row_number
from halfstar.plans.joins import lookup, union_all
from halfstar.plans.scratch import materialize, save_scratch

INITIAL_BATCH_SIZE = 256
BATCH_GROWTH_FACTOR = 8
MOVIES_PER_BLOCK = 16_384
USERS_PER_GROUP = 16_384
SCORES_PER_STEP = 2_000_000
# The upper bound is precomputed at this many steps of ``|p|``; a user's norm is rounded up to one.
NORM_STEPS = 32

# Candidates are stored best first. ``loss`` is the negated score, so an ascending sort gives that order.
_CANDIDATES_SCHEMA = "ARRAY<STRUCT<loss: DOUBLE, movie_id: BIGINT>>"


def _factor_norm() -> Column:
    return F.expr(
        "sqrt(aggregate(factors, 0D, (squares, x) -> squares + x * x))"
    ).alias("norm")


def recommend_by_factors(
    model: FactorModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` unrated movies: ``user_id``, ``place``, ``movie_id``, ``pred``."""
    users = save_scratch(
        model.effects.users.select("user_id", "b_u", "factors", _factor_norm()),
        typical=F.avg("norm") + F.stddev_pop("norm"),
        longest=F.max("norm"),
    )
    priority = F.col("b_i") + F.col("norm") * number(users.measures["typical"])
    movies = model.effects.movies.select("movie_id", "b_i", "factors", _factor_norm())
    movies = save_scratch(
        with_row_number(movies, [priority.desc(), "movie_id"], "turn", start=0)
    )
    movie_ranks = movies.rows.select("movie_id", "turn")
    rated = lookup(
        ratings.filter(is_valid_rating()), movie_ranks, "movie_id", "inner"
    ).select("user_id", "turn")

    active_users = users.rows.withColumn("picks", F.array().cast(_CANDIDATES_SCHEMA))
    n_active = users.count
    finished_dfs = [active_users.limit(0)]
    for start, end in _batch_ranges(movies.count):
        rated = materialize(rated)
        in_batch = F.col("turn").between(start, end - 1)
        batch_movies = movies.rows.filter(in_batch)
        seen = rated.filter(in_batch)
        updated_users = _update_top_k(
            active_users, n_active, batch_movies, range(start, end), seen, k
        )
        remaining_movies = movies.rows.filter(F.col("turn") >= end)
        kth_score = F.coalesce(-F.get("picks", k - 1)["loss"], F.lit(-math.inf))
        is_done = kth_score >= _score_upper_bound(
            remaining_movies, users.measures["longest"] or 1.0
        )
        state = save_scratch(
            updated_users.withColumn("done", is_done), n_done=F.count_if("done")
        )
        finished_dfs.append(state.rows.filter("done").drop("done"))
        active_users = state.rows.filter("NOT done").drop("done")
        if not (n_active := state.count - state.measures["n_done"]):
            break
        rated = lookup(
            rated.filter(~in_batch),
            active_users.select("user_id"),
            "user_id",
            "left_semi",
        )

    pred = number(model.effects.mu) + F.col("b_u") - F.col("pick.loss")
    return (
        union_all(finished_dfs)
        .select("*", F.posexplode("picks").alias("index", "pick"))
        .select(
            "user_id", F.expr("index + 1 AS place"), "pick.movie_id", pred.alias("pred")
        )
    )


def _batch_ranges(n_movies: int) -> Iterator[tuple[int, int]]:
    start, size = 0, INITIAL_BATCH_SIZE
    while start < n_movies:
        yield start, min(start + size, n_movies)
        start = start + size
        size = size * BATCH_GROWTH_FACTOR


def _score_upper_bound(movies: DataFrame, max_user_norm: float) -> Column:
    """Return an upper bound on the score of any of ``movies``, given a user's ``norm``."""
    step = max_user_norm / NORM_STEPS
    bound_exprs = (
        f"max(b_i + norm * {index * step!r}D)" for index in range(NORM_STEPS + 2)
    )
    bounds = [
        -np.inf if bound is None else bound
        for bound in movies.selectExpr(*bound_exprs).first()
    ]
    return F.lit(np.array(bounds))[F.ceil(F.col("norm") / step).cast("int")]


def _update_top_k(
    users: DataFrame,
    n_users: int,
    batch_movies: DataFrame,
    rank_range: range,
    rated: DataFrame,
    k: int,
) -> DataFrame:
    """Merge one batch of movies into each user's top-k ``picks``.

    If the batch fits in one block, each user is processed by one task and updated without a join.
    """
    n_groups = math.ceil(n_users / USERS_PER_GROUP)
    n_blocks = math.ceil(len(rank_range) / MOVIES_PER_BLOCK)
    block = F.expr(f"int((turn - {rank_range.start}) DIV {MOVIES_PER_BLOCK}) AS block")
    offset = F.expr(f"int((turn - {rank_range.start}) % {MOVIES_PER_BLOCK})")
    movie_array = F.sort_array(
        F.collect_list(F.struct("turn", "movie_id", "b_i", "factors", "norm"))
    )
    blocks = batch_movies.groupBy(block).agg(movie_array.alias("movies"))
    blocks = blocks.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    )
    seen = rated.groupBy("user_id", block).agg(F.collect_set(offset).alias("seen"))
    passthrough_schema = users.select(
        users.columns if n_blocks == 1 else ["user_id"]
    ).schema
    user_blocks = (
        users.withColumn("group", F.pmod(F.hash("user_id"), F.lit(max(n_groups, 1))))
        .withColumn(
            "to_beat", F.coalesce(-F.get("picks", k - 1)["loss"], F.lit(-math.inf))
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .drop(*{"picks", "b_u"}.difference(passthrough_schema.names))
        .join(seen, ["user_id", "block"], "left")
    )

    def search_tile(user_table: pa.Table, movie_table: pa.Table) -> pa.Table:
        candidates = _search_block(user_table, movie_table["movies"][0].values, k)
        return pa.table(
            {name: user_table[name] for name in passthrough_schema.names}
            | {"found": candidates}
        )

    # Tiles are small but compute-heavy, so repartition explicitly to stop AQE coalescing them by size.
    tile_keys = ("group", "block")
    n_partitions = min(2 * max(n_groups, 1) * n_blocks, 100_000)
    grouped = (
        df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (user_blocks, blocks)
    )
    schema_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_schema
    )
    results = (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(search_tile, f"{schema_ddl}, found {_CANDIDATES_SCHEMA}")
    )
    if n_blocks > 1:
        all_candidates = F.flatten(F.collect_list("found")).alias("found")
        per_user = (
            results.filter(F.size("found") > 0).groupBy("user_id").agg(all_candidates)
        )
        results = users.join(per_user, "user_id", "left")
    merged = F.slice(F.sort_array(F.concat("picks", "found")), 1, k)
    return results.withColumn("picks", F.coalesce(merged, "picks")).drop("found")


def _search_block(users: pa.Table, movies: pa.StructArray, k: int) -> pa.ListArray:
    """Return each user's top ``k`` unseen movies in a block.

    A user gets an empty list if the block's upper bound is below their current k-th best score.
    """
    movie_ids, effects, norms = (
        movies.field(n).to_numpy() for n in ("movie_id", "b_i", "norm")
    )
    factors = _to_matrix(movies.field("factors"))
    k = min(k, len(movies))
    upper_bounds = effects.max() + norms.max() * users["norm"].to_numpy()
    can_improve = upper_bounds >= users["to_beat"].to_numpy()
    users = users.select(["factors", "seen"]).filter(can_improve)
    losses = [np.empty((0, k))]
    top_ids = [np.empty((0, k), np.int64)]
    for user_batch in filter(
        len, users.to_batches(max(SCORES_PER_STEP // len(movies), 1))
    ):
        loss = -(_to_matrix(user_batch["factors"]) @ factors.T + effects)
        user_indices = np.repeat(
            np.arange(len(user_batch)), user_batch["seen"].value_lengths().fill_null(0)
        )
        loss[user_indices, user_batch["seen"].flatten().to_numpy()] = np.inf
        top_indices = np.argpartition(loss, k - 1, axis=1)[:, :k]
        losses.append(np.take_along_axis(loss, top_indices, 1))
        top_ids.append(movie_ids[top_indices])
    losses = np.vstack(losses)
    top_ids = np.vstack(top_ids)
    is_unseen = np.isfinite(losses)
    candidates = pa.StructArray.from_arrays(
        [losses[is_unseen], top_ids[is_unseen]], ["loss", "movie_id"]
    )
    lengths = np.zeros(len(can_improve), np.int32)
    lengths[can_improve] = is_unseen.sum(axis=1)
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), candidates
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
