"""Exact, incremental distinct counts of users, movies, user-movie pairs and genre combinations.

Seen values are stored as bitmaps under the date they were first received. Each load reads only the
bitmap words it touches and writes only the bits it sets. The history is never rescanned, and a
day's data may arrive out of order or across several loads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.metrics import sum_or_zero
from halfstar.functions.times import utc_date
from halfstar.jobs.deliveries import register_new_deliveries
from halfstar.operators.bitmaps import first_seen_bits, to_bitmaps, unite
from halfstar.plans.concurrency import run_concurrently
from halfstar.plans.joins import union_all, union_with_label
from halfstar.plans.scratch import materialize, scratch_scope
from halfstar.sources.layers import LayeredTable
from halfstar.sources.store import Draft, Store, Version
from halfstar.sources.tables import USER_MOVIE_KEY

MEASURES = ("distinct_users", "distinct_movies", "distinct_pairs", "distinct_genres")
_BITMAP_WORD_KEY = ("measure", "genres", "movie_id", "word")
_SEEN_TABLE = LayeredTable(
    "seen",
    "measure STRING, received_date DATE, genres STRING, movie_id BIGINT, word BIGINT, bits BIGINT",
    unite,
    _BITMAP_WORD_KEY,
)


@scratch_scope()
def store_distinct_counts(
    history: DataFrame, movies: DataFrame, table: Store
) -> Version:
    """Initialize the counts from the undated history. Rows without a rating are counted too."""
    undated = history.select(
        *USER_MOVIE_KEY, F.lit(None).cast("date").alias("received_date")
    )
    return _update_distinct_counts(undated, movies, table.draft(), None)


@scratch_scope()
def add_deliveries_to_distinct_counts(
    load: DataFrame, movies: DataFrame, table: Store
) -> Version:
    """Add a load to the counts by UTC date of ``received_at``, deduplicating on ``delivery_id``."""
    previous, draft = table.current(), table.draft()
    received_date = utc_date(F.unix_seconds("received_at")).alias("received_date")
    new_deliveries = register_new_deliveries(
        load.select("delivery_id", *USER_MOVIE_KEY, received_date), draft, previous
    )
    return (
        _update_distinct_counts(new_deliveries.rows, movies, draft, previous)
        if new_deliveries.count
        else previous
    )


def read_distinct_counts(version: Version) -> DataFrame:
    """Return cumulative ``n_rows`` and ``MEASURES`` per ``load_no`` (0 for history, then by date)."""
    cumulative_window = Window.orderBy("received_date")
    return version.read("gains").select(
        F.count("received_date").over(cumulative_window).cast("int").alias("load_no"),
        "received_date",
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("n_rows", *MEASURES)
        ),
    )


def _update_distinct_counts(
    df: DataFrame, movies: DataFrame, draft: Draft, previous: Version | None
) -> Version:
    """Store the values first seen in ``df`` and update the daily increments in ``gains``."""
    incoming_bitmaps = materialize(to_bitmaps(_members(df, movies), "member"))
    if previous:
        stored_bitmaps = _SEEN_TABLE.matching(draft.spark, previous, incoming_bitmaps)
        deltas = materialize(_compute_bitmap_deltas(stored_bitmaps, incoming_bitmaps))
        previous_gains = previous.read("gains")
    else:
        deltas = incoming_bitmaps.withColumn("gain", F.bit_count("bits"))
        previous_gains = draft.spark.sql(
            "SELECT date(NULL) AS received_date, 0L AS n_rows"
        )
    gain_columns = (
        F.when(F.col("measure") == name, F.col("gain")).alias(name) for name in MEASURES
    )
    row_counts = df.select("received_date", F.lit(1).alias("n_rows"))
    increments = union_all(
        [previous_gains, row_counts, deltas.select("received_date", *gain_columns)]
    )
    gains = increments.groupBy("received_date").agg(
        *(sum_or_zero(c).alias(c) for c in ("n_rows", *MEASURES))
    )
    run_concurrently(
        draft.spark,
        lambda: _SEEN_TABLE.add(
            draft, previous, deltas.filter("bits != 0").drop("gain")
        ),
        lambda: draft.write("gains", gains),
    )
    return draft.commit()


def _members(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Encode each measure as integer members of sets. A pair is a user id in its movie's set.

    Each genre combination is its own set, with the single member 0. Null genres are encoded as
    member 1 of the set keyed by ''.
    """

    def select_members(
        source: DataFrame, genres_expr: str, movie_id_expr: str, member_expr: str
    ) -> DataFrame:
        aliased_exprs = (
            f"{genres_expr} AS genres",
            f"{movie_id_expr} AS movie_id",
            f"{member_expr} AS member",
        )
        return source.selectExpr("received_date", *aliased_exprs)

    daily_movies = materialize(df.select("received_date", "movie_id").distinct())
    daily_genres = daily_movies.join(
        movies.select("movie_id", "genres"), "movie_id", "left"
    )
    return union_with_label(
        "measure",
        distinct_users=select_members(df, "''", "0L", "user_id"),
        distinct_movies=select_members(daily_movies, "''", "0L", "movie_id"),
        distinct_pairs=select_members(df, "''", "movie_id", "user_id"),
        distinct_genres=select_members(
            daily_genres, "coalesce(genres, '')", "0L", "bigint(genres IS NULL)"
        ),
    )


def _compute_bitmap_deltas(
    stored_bitmaps: DataFrame, incoming_bitmaps: DataFrame
) -> DataFrame:
    """Return the newly first-seen ``bits`` and net bit count change (``gain``) per word and date.

    The gain can be negative: late-arriving data may move an id to an earlier first-seen date.
    """
    combined = union_all(
        [stored_bitmaps.withColumn("old", F.col("bits")), incoming_bitmaps]
    )
    daily_bitmaps = combined.groupBy(*_BITMAP_WORD_KEY, "received_date").agg(
        F.zeroifnull(F.bit_or("old")).alias("old"), F.bit_or("bits").alias("new")
    )
    first_seen = daily_bitmaps.withColumns(
        {
            c: first_seen_bits(c, _BITMAP_WORD_KEY, "received_date")
            for c in ("old", "new")
        }
    )
    return first_seen.filter("old != new").selectExpr(
        *_BITMAP_WORD_KEY,
        "received_date",
        "new & ~old AS bits",
        "bit_count(new) - bit_count(old) AS gain",
    )
