"""Jobs measuring each claim's spread over the collected posts.

Each takes ``(spark, tables_dir)``. The collected posts are the valid feed
records, normalized, latest delivery per claim and tweet.
"""

from pyspark.sql import DataFrame, SparkSession

from hoaxtrail.operators import posts as po
from hoaxtrail.operators import retweets as rt
from hoaxtrail.operators import spread as sp
from hoaxtrail.sources.tables import read_table

LINK_COLUMNS = ["topic", "tweet_id", "user_id", "type", "original_status_url", "posted_time"]


def claim_posts(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    return po.collected_posts(read_table(spark, tables_dir, "feed_messages"), extra=extra)


def claim_posts_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected posts' keys, accounts, days and originals, written once for jobs that read them twice.

    Two branches of one job prune different columns, so Spark cannot share
    their scans; without the cut each branch would parse the feed again. The
    posts' texts and lists stay out of the written copy.
    """
    return claim_posts(spark, tables_dir).select(*LINK_COLUMNS).checkpoint()


def spread_by_state_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, retweets and users per claim, US state and day: the spread map over time."""
    return sp.spread_by_state_day(claim_posts(spark, tables_dir))


def spread_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spread_by_country(claim_posts(spark, tables_dir))


def spread_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spread_by_state(claim_posts(spark, tables_dir))


def spread_by_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spread_by_point(claim_posts(spark, tables_dir))


def spread_by_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spread_by_country_day(claim_posts(spark, tables_dir))


def spread_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spread_timeline(claim_posts(spark, tables_dir))


def spread_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.spread_edges(claim_posts_once(spark, tables_dir))


def retweet_ratio_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.retweet_ratio_by_state(claim_posts(spark, tables_dir))


def state_share_by_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.state_share_by_claim(claim_posts(spark, tables_dir))


def top_author_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.top_author_share(claim_posts(spark, tables_dir))


def claim_spread_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.claim_spread_summary(claim_posts(spark, tables_dir))


def claim_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.claim_peak_day(claim_posts(spark, tables_dir))


def top_states_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.top_states_per_claim(claim_posts(spark, tables_dir))


def top_hashtags_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.top_hashtags_per_claim(claim_posts(spark, tables_dir))


def top_spreaders_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.top_spreaders_per_claim(claim_posts_once(spark, tables_dir))


def top_retweeted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.top_retweeted_posts(claim_posts(spark, tables_dir))


def retweet_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.retweet_cascades(claim_posts_once(spark, tables_dir))


def claim_reach_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.claim_reach_by_day(claim_posts_once(spark, tables_dir))


def topic_user_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.topic_user_overlap(claim_posts_once(spark, tables_dir))


def cross_claim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.cross_claim_users(claim_posts(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.hashtag_cooccurrence(claim_posts(spark, tables_dir))


def linked_domains_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.linked_domains_per_claim(claim_posts(spark, tables_dir))


def posting_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.posting_hour_profile(claim_posts(spark, tables_dir, extra=["posted_hour"]))


def monthly_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.monthly_spread(claim_posts(spark, tables_dir))


def collection_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.collection_lag(claim_posts(spark, tables_dir))


def spread_rollup_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.spread_rollup_place(claim_posts(spark, tables_dir))


def claim_first_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.claim_first_posts(claim_posts(spark, tables_dir, extra=["created_utc"]))


def claim_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per hour in each claim's first 48 hours, from its first dated post."""
    return sp.claim_velocity(claim_posts(spark, tables_dir, extra=["created_utc"]))


def claim_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language communities carry each claim: posts, accounts and share per language."""
    return sp.claim_language_mix(claim_posts(spark, tables_dir, extra=["lang"]))


def claim_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim's posts in waves parted by two silent weeks: which claims come back, and with new accounts?"""
    return sp.claim_waves(claim_posts(spark, tables_dir, extra=["created_utc"]).select("topic", "user_id", "created_utc").checkpoint())
