"""Association rules ("users who liked these movies also liked that one"), mined with FP-growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import is_liked
from halfstar.plans.joins import lookup
from halfstar.plans.scratch import materialize, save_scratch
from halfstar.sources.parquet import empty_df
from halfstar.sources.tables import USER_MOVIE_KEY


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 20,
    min_share: float = 0.001,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return ``liked_ids``, ``movie_id``, ``n_users``, ``confidence`` and ``lift`` for each rule.

    A rule's movies must be liked together by at least ``min_users`` users, and by at least
    ``min_share`` of the users with any likes. This also bounds the number of frequent movies to
    the mean number of likes per user divided by ``min_share``.
    """
    likes = materialize(ratings.filter(is_liked()).select(*USER_MOVIE_KEY).distinct())
    n_users = likes.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(Fraction(str(min_share)) * n_users), 1)
    like_counts = likes.groupBy("movie_id").agg(F.count("*").alias("n_fans"))
    like_counts = materialize(like_counts.filter(F.col("n_fans") >= min_count))
    itemsets = _find_frequent_itemsets(
        lookup(likes, like_counts, "movie_id", "left_semi"), min_count
    )

    antecedents = (
        like_counts.select(F.array("movie_id"), "n_fans")
        .union(itemsets)
        .toDF("premise", "n_premise")
    )
    rules = itemsets.select("*", F.explode("items").alias("movie_id"))
    rules = rules.withColumn("premise", F.array_remove("items", F.col("movie_id")))
    confidence = F.col("freq") / F.col("n_premise")
    return (
        lookup(rules.join(antecedents, "premise", "left"), like_counts, "movie_id")
        .filter(confidence >= min_confidence)
        .select(
            F.array_join("premise", "|").alias("liked_ids"),
            "movie_id",
            F.col("freq").alias("n_users"),
            confidence.alias("confidence"),
            (confidence * n_users / F.col("n_fans")).alias("lift"),
        )
    )


def _find_frequent_itemsets(likes: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted ``items`` and ``freq`` of each frequent itemset of two or more movies."""
    per_user = likes.groupBy("user_id").agg(F.collect_list("movie_id").alias("items"))
    baskets = save_scratch(per_user.filter("size(items) > 1").select("items"))
    if baskets.count < min_count:
        return empty_df(likes.sparkSession, "items ARRAY<BIGINT>, freq BIGINT")
    n_partitions = int(likes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # FPGrowth rounds minSupport up to a count, so subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / baskets.count, numPartitions=n_partitions
    )
    itemsets = fp_growth.fit(baskets.rows).freqItemsets.filter("size(items) > 1")
    return materialize(itemsets.withColumn("items", F.sort_array("items")))
