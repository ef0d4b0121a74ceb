"""Approximate spread measures for cheap refreshes over the full feed.

Distinct accounts use HyperLogLog sketches (``hll_sketch_agg``): a sketch
stays exact-size coupons for small groups and a fixed number of registers
for large ones, is merged map-side before the shuffle, and can be stored
and unioned later (``hll_union_agg``) instead of re-reading the posts. With
``lg_k = 16`` the relative standard error is about 0.4 %, so the 2 % bound
sits beyond four standard errors.

Quantiles use Spark's Greenwald-Khanna ``percentile_approx``; its rank
error is at most ``n / accuracy``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoaxtrail.operators.spread import has_day, has_state, post_tags, top_per_topic

HLL_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_users_by_state_day(posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Posts (exact) and distinct accounts (sketched) per claim, state and day."""
    return (
        posts.filter(has_day() & has_state())
        .groupBy("topic", "posted_time", "location")
        .agg(F.count(F.lit(1)).alias("n_posts"), approx_distinct("user_id", lg_k).alias("n_users_approx"))
    )


def user_sketches_by_state_day(posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """The stored form: one mergeable sketch of the accounts per claim, state and day."""
    return (
        posts.filter(has_day() & has_state())
        .groupBy("topic", "posted_time", "location")
        .agg(F.hll_sketch_agg(F.col("user_id"), lg_k).alias("users_sketch"))
    )


def merge_user_sketches(stored: DataFrame, posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Stored sketches with more posts counted in.

    An account counts once, so posts that were merged before change nothing.
    """
    return (
        stored.unionByName(user_sketches_by_state_day(posts, lg_k))
        .groupBy("topic", "posted_time", "location")
        .agg(F.hll_union_agg("users_sketch").alias("users_sketch"))
    )


def approx_claim_reach(posts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Posts (exact) and distinct accounts (sketched) per claim."""
    return posts.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_posts"), approx_distinct("user_id", lg_k).alias("n_users_approx")
    )


def approx_retweet_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of each claim's whole-number retweet counters."""
    values = posts.filter(F.col("retweet_count").rlike("^[0-9]+$")).select(
        "topic", F.col("retweet_count").try_cast("long").alias("v")
    ).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return values.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "topic", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Each claim's ``k`` most used hashtags with their post counts.

    The (claim, tag) counts are partial aggregates before the shuffle, so
    their cost is the number of distinct tags per map task, not the number
    of posts; the counts are exact, well inside the error bound.
    """
    counts = post_tags(posts).groupBy("topic", "hashtag").agg(F.count(F.lit(1)).alias("n_posts_approx"))
    top = top_per_topic(counts, k, [F.col("n_posts_approx").desc(), F.col("hashtag").asc()])
    return top.select("topic", "hashtag", "n_posts_approx")
