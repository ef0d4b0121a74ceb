"""The retweet side of the spread: edges, cascades and most-retweeted posts.

A retweet row carries its original's id in ``original_status_url``; the
original is *collected* when the same claim has a row with that tweet id.
One original can be retweeted across the whole feed, so every join with the
originals first aggregates the retweets by original (a partial aggregate
before the shuffle) and joins the much smaller result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoaxtrail.operators.spread import top_per_topic


def retweets(posts: DataFrame) -> DataFrame:
    return posts.filter((F.col("type") == "retweet") & F.col("original_status_url").isNotNull())


def originals(posts: DataFrame) -> DataFrame:
    """(topic, original_id, original_user_id) for every collected post."""
    return posts.select("topic", F.col("tweet_id").alias("original_id"), F.col("user_id").alias("original_user_id"))


def spread_edges(posts: DataFrame) -> DataFrame:
    """Retweets per claim from each original author to each retweeting user.

    The author is null when the original was not collected (or the retweet
    names no original); null authors form one group.
    """
    per_original = (
        posts.filter(F.col("type") == "retweet")
        .groupBy("topic", F.col("original_status_url").alias("original_id"), F.col("user_id").alias("retweeter_user_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_original.join(originals(posts), ["topic", "original_id"], "left")
        .groupBy("topic", "original_user_id", "retweeter_user_id")
        .agg(F.sum("n").alias("n_retweets"))
    )


def top_spreaders_per_claim(posts: DataFrame, k: int = 10) -> DataFrame:
    """Accounts whose collected posts were retweeted most within each claim."""
    received = (
        retweets(posts)
        .groupBy("topic", F.col("original_status_url").alias("original_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(originals(posts), ["topic", "original_id"])
        .groupBy("topic", F.col("original_user_id").alias("user_id"))
        .agg(F.sum("n").alias("n_retweets_received"))
    )
    top = top_per_topic(received, k, [F.col("n_retweets_received").desc(), F.col("user_id").asc()])
    return top.select("topic", "rank", "user_id", "n_retweets_received")


def cascade_sizes(posts: DataFrame) -> DataFrame:
    return retweets(posts).groupBy("topic", F.col("original_status_url").alias("original_id")).agg(
        F.count(F.lit(1)).alias("n_retweets"),
        F.count_distinct("user_id").alias("n_retweeters"),
        F.min("posted_time").alias("first_day"),
        F.max("posted_time").alias("last_day"),
    )


def top_retweeted_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """Originals retweeted most per claim, collected or not."""
    top = top_per_topic(
        cascade_sizes(posts).drop("first_day", "last_day"),
        k,
        [F.col("n_retweets").desc(), F.col("original_id").asc()],
    )
    return top.select("topic", "rank", "original_id", "n_retweets", "n_retweeters")


def retweet_cascades(posts: DataFrame) -> DataFrame:
    """Each cascade's size, retweeters, first and last day and whether its original was collected."""
    collected = posts.select("topic", F.col("tweet_id").alias("original_id"), F.lit(True).alias("collected"))
    return (
        cascade_sizes(posts)
        .join(collected, ["topic", "original_id"], "left")
        .withColumn("collected", F.coalesce("collected", F.lit(False)))
    )


#: Accounts that one task pairs with each other, of those that retweeted an original in one time slot.
CROWD = 1000


def coordinated_retweeters(retweets: DataFrame, seconds: int = 600, crowd: int = CROWD) -> DataFrame:
    """(user_a, user_b, n_originals): accounts that retweeted the same originals at most ``seconds`` apart.

    ``retweets`` has original_id, user_id and created_utc (whole seconds), one
    row per retweet. Time is cut into slots of ``seconds``: two retweets in one
    slot are always near enough, those in neighbouring slots if the last of the
    one and the first of the other are, all others never. So each account needs
    one row per original and slot. Where many accounts share a slot, their
    pairs are dealt over tasks.
    """
    instant = F.col("created_utc").cast("long")
    slots = (
        retweets.where("original_id is not null and user_id is not null and created_utc is not null")
        .groupBy("original_id", F.floor(instant / seconds).alias("slot"), "user_id")
        .agg(F.min(instant).alias("first"), F.max(instant).alias("last"))
        .checkpoint()
    )
    # Each slot meets itself and the one before; the later side is dealt by account, the earlier one copied.
    parts = slots.groupBy("original_id", "slot").agg(F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias("parts")).where("parts > 1")
    later = slots.join(parts, ["original_id", "slot"], "left").withColumn(
        "part", F.pmod(F.xxhash64("user_id"), F.coalesce("parts", F.lit(1))).cast("int")
    )
    meets = slots.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1))).join(parts, ["original_id", "slot"], "left")
    earlier = meets.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).select(
        "original_id", "slot", "part", F.col("user_id").alias("other"), F.col("first").alias("other_first"), F.col("last").alias("other_last")
    )
    same_slot = F.floor(F.col("other_first") / seconds) == F.col("slot")
    near = F.when(same_slot, F.col("user_id") < F.col("other")).otherwise(
        (F.col("user_id") != F.col("other")) & (F.col("first") - F.col("other_last") <= seconds)
    )
    return (
        later.join(earlier, ["original_id", "slot", "part"])
        .where(near)
        .select("original_id", F.least("user_id", "other").alias("user_a"), F.greatest("user_id", "other").alias("user_b"))
        .distinct()
        .groupBy("user_a", "user_b")
        .agg(F.count(F.lit(1)).alias("n_originals"))
    )
