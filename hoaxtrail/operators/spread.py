"""How each claim spread: counts by place, day, month, hour and account.

All operators take the collected posts (one row per claim and tweet, see
:func:`hoaxtrail.operators.posts.collected_posts`) and group them. Every
aggregate is partial before its shuffle, distinct counts included, so a hot
claim or a prolific account adds rows to a partial aggregate, not to one
task. Per-claim rankings use ``row_number() <= k``, which Spark limits per
map task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoaxtrail.functions.post_fields import UNKNOWN_POINT
from hoaxtrail.functions.text import distinct_words, url_host


def is_retweet() -> Column:
    return F.col("type") == "retweet"


def measures() -> list[Column]:
    """Posts (retweets included), retweets and distinct posting accounts."""
    return [
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(is_retweet()).alias("n_retweets"),
        F.count_distinct("user_id").alias("n_users"),
    ]


def has_day() -> Column:
    return F.col("posted_time").isNotNull()


def has_state() -> Column:
    return F.col("location") != ""


def has_country() -> Column:
    return F.col("country_code").isNotNull() & (F.col("country_code") != "")


def spread_by_state_day(posts: DataFrame) -> DataFrame:
    """Posts, retweets and users per claim, US state and day."""
    return posts.filter(has_day() & has_state()).groupBy("topic", "posted_time", "location").agg(*measures())


def spread_by_country(posts: DataFrame) -> DataFrame:
    return posts.filter(has_country()).groupBy("topic", "country_code").agg(*measures())


def spread_by_state(posts: DataFrame) -> DataFrame:
    return posts.filter(has_state()).groupBy("topic", "location").agg(*measures())


def spread_by_point(posts: DataFrame) -> DataFrame:
    """Per map point; the unknown point ``0 0`` is left off."""
    return posts.filter(F.col("geo_coordinates") != UNKNOWN_POINT).groupBy("topic", "geo_coordinates").agg(*measures())


def spread_map(posts: DataFrame, level: str) -> DataFrame:
    """Measures per claim and place, ``level`` one of country, state or point."""
    by_level = {"country": spread_by_country, "state": spread_by_state, "point": spread_by_point}
    if level not in by_level:
        raise ValueError(f"level must be one of {sorted(by_level)}, got {level!r}")
    return by_level[level](posts)


def spread_by_country_day(posts: DataFrame) -> DataFrame:
    return posts.filter(has_day() & has_country()).groupBy("topic", "posted_time", "country_code").agg(*measures())


def spread_timeline(posts: DataFrame) -> DataFrame:
    """Per claim and day, with a running total of posts in date order."""
    daily = posts.filter(has_day()).groupBy("topic", "posted_time").agg(*measures())
    running = Window.partitionBy("topic").orderBy("posted_time").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cum_posts", F.sum("n_posts").over(running))


def retweet_ratio_by_state(posts: DataFrame) -> DataFrame:
    counts = posts.filter(has_state()).groupBy("topic", "location").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(is_retweet()).alias("n_retweets")
    )
    return counts.withColumn("retweet_share", F.col("n_retweets") / F.col("n_posts"))


def state_share_by_claim(posts: DataFrame) -> DataFrame:
    """Each state's share of a claim's located posts; shares of a claim sum to 1."""
    counts = posts.filter(has_state()).groupBy("topic", "location").agg(F.count(F.lit(1)).alias("n_posts"))
    # At most 50 rows per claim reach this window.
    return counts.withColumn("share", F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy("topic")))


def top_per_topic(counts: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each claim in ``order``, numbered from 1."""
    w = Window.partitionBy("topic").orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_states_per_claim(posts: DataFrame, k: int = 3) -> DataFrame:
    counts = posts.filter(has_state()).groupBy("topic", "location").agg(F.count(F.lit(1)).alias("n_posts"))
    top = top_per_topic(counts, k, [F.col("n_posts").desc(), F.col("location").asc()])
    return top.select("topic", "rank", "location", "n_posts")


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per claim, post and distinct lower-cased hashtag."""
    tags = F.array_distinct(
        F.filter(F.split(F.lower(F.col("hashtags")), ",", -1), lambda t: t != F.lit(""))
    )
    return posts.select("topic", "tweet_id", F.explode(tags).alias("hashtag"))


def top_hashtags_per_claim(posts: DataFrame, k: int = 10) -> DataFrame:
    counts = post_tags(posts).groupBy("topic", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    top = top_per_topic(counts, k, [F.col("n_posts").desc(), F.col("hashtag").asc()])
    return top.select("topic", "rank", "hashtag", "n_posts")


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Pairs of tags used together in one post, per claim, with the number of posts.

    Pairs are formed inside each post's own tag list, which a post's length
    bounds; nothing pairs rows across posts.
    """
    tags = F.array_sort(
        F.array_distinct(F.filter(F.split(F.lower(F.col("hashtags")), ",", -1), lambda t: t != F.lit("")))
    )
    with_tags = posts.select("topic", tags.alias("tags")).filter(F.size("tags") >= 2)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("tags") - 1),
            lambda i: F.transform(
                F.slice("tags", i + 1, F.size("tags")),
                lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return (
        with_tags.select("topic", F.explode(pairs).alias("p"))
        .groupBy("topic", F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def top_author_share(posts: DataFrame) -> DataFrame:
    """Each claim's account with most posts (ties: smallest id) and its share."""
    per_user = posts.groupBy("topic", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    first = F.min(F.struct((-F.col("posts")).alias("order"), "user_id", "posts")).alias("top")
    return (
        per_user.groupBy("topic")
        .agg(F.sum("posts").alias("n_posts"), first)
        .select("topic", "n_posts", F.col("top.user_id").alias("top_user_id"), F.col("top.posts").alias("top_posts"))
        .withColumn("share", F.col("top_posts") / F.col("n_posts"))
    )


def claim_spread_summary(posts: DataFrame) -> DataFrame:
    return posts.groupBy("topic").agg(
        *measures(),
        F.min("posted_time").alias("first_day"),
        F.max("posted_time").alias("last_day"),
        F.count_distinct("posted_time").alias("n_days"),
        F.count_distinct(F.when(has_state(), F.col("location"))).alias("n_states"),
    )


def claim_peak_day(posts: DataFrame) -> DataFrame:
    """The day with most posts per claim; the earliest on a tie."""
    daily = posts.filter(has_day()).groupBy("topic", "posted_time").agg(F.count(F.lit(1)).alias("n_posts"))
    top = top_per_topic(daily, 1, [F.col("n_posts").desc(), F.col("posted_time").asc()])
    return top.select("topic", F.col("posted_time").alias("peak_day"), "n_posts")


def claim_reach_by_day(posts: DataFrame) -> DataFrame:
    """Accounts posting for the first time on each day, and accounts so far."""
    dated = posts.filter(has_day())
    firsts = (
        dated.groupBy("topic", "user_id")
        .agg(F.min("posted_time").alias("posted_time"))
        .groupBy("topic", "posted_time")
        .agg(F.count(F.lit(1)).alias("n_new_users"))
    )
    days = dated.select("topic", "posted_time").distinct()
    running = Window.partitionBy("topic").orderBy("posted_time").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(firsts, ["topic", "posted_time"], "left")
        .withColumn("n_new_users", F.coalesce("n_new_users", F.lit(0)).cast("long"))
        .withColumn("cum_users", F.sum("n_new_users").over(running))
    )


def monthly_spread(posts: DataFrame) -> DataFrame:
    """Posts per claim and calendar month, with the change from the month before."""
    monthly = (
        posts.filter(has_day())
        .groupBy("topic", F.substring("posted_time", 1, 7).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1), "yyyy-MM")
    w = Window.partitionBy("topic").orderBy("month")
    prev = F.when(F.lag("month").over(w) == prev_month, F.lag("n_posts").over(w)).otherwise(F.lit(0))
    return monthly.withColumn("prev_posts", prev.cast("long")).withColumn(
        "change", F.col("n_posts") - F.col("prev_posts")
    )


def posting_hour_profile(posts: DataFrame) -> DataFrame:
    """Posts per claim and hour of day as written in created_at (needs ``posted_hour``)."""
    return (
        posts.filter(has_day())
        .groupBy("topic", F.col("posted_hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )


def collection_lag(posts: DataFrame) -> DataFrame:
    """Days from posting to arrival in the feed: least, lower median and greatest."""
    from hoaxtrail.functions.timeparse import utc_date

    lag = F.datediff(utc_date(F.col("received_at")), F.to_date("posted_time"))
    return (
        posts.filter(has_day())
        .withColumn("lag", lag)
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.min("lag").alias("min_lag"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def spread_rollup_place(posts: DataFrame) -> DataFrame:
    """Posts and users per claim, country and state, with country and claim subtotals."""
    rolled = (
        posts.filter(has_country())
        .rollup("topic", "country_code", "location")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_distinct("user_id").alias("n_users"),
            F.grouping_id().alias("_gid"),
        )
        .filter(F.col("_gid") < 7)
    )
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "country").otherwise("topic")
    return rolled.select("topic", level.alias("level"), "country_code", "location", "n_posts", "n_users")


def cross_claim_users(posts: DataFrame) -> DataFrame:
    """Accounts that posted about two or more claims."""
    return (
        posts.groupBy("user_id")
        .agg(F.count_distinct("topic").alias("n_topics"), F.count(F.lit(1)).alias("n_posts"))
        .filter(F.col("n_topics") >= 2)
    )


# An account active in more claims than this has its claim pairs dealt out
# over several join tasks instead of one.
TOPICS_PER_TASK = 256


def topic_user_overlap(posts: DataFrame, topics_per_task: int = TOPICS_PER_TASK) -> DataFrame:
    """Pairs of claims sharing accounts: shared accounts and Jaccard similarity.

    Claim pairs are formed per account by a self-join on the account. An
    account in T claims yields T*(T-1)/2 pairs under one join key, so the
    pair work for such accounts is salted: one side is spread over
    ``ceil(T / topics_per_task)`` salts by a hash of the claim, the other is
    copied to every salt, and each pair is still produced exactly once.
    """
    pairs = posts.select("topic", "user_id").distinct()
    degree = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg"))
    salted = pairs.join(degree, "user_id").withColumn(
        "n_salts", F.greatest(F.lit(1), F.ceil(F.col("deg") / F.lit(topics_per_task))).cast("int")
    )
    a = salted.select(
        "user_id",
        F.col("topic").alias("topic_a"),
        F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"),
    )
    b = salted.select(
        "user_id",
        F.col("topic").alias("topic_b"),
        F.pmod(F.xxhash64("topic"), F.col("n_salts")).cast("int").alias("salt"),
    )
    shared = (
        a.join(b, ["user_id", "salt"])
        .filter(F.col("topic_a") < F.col("topic_b"))
        .groupBy("topic_a", "topic_b")
        .agg(F.count(F.lit(1)).alias("n_shared"))
    )
    sizes = pairs.groupBy("topic").agg(F.count(F.lit(1)).alias("n_users"))
    sa = sizes.select(F.col("topic").alias("topic_a"), F.col("n_users").alias("n_a"))
    sb = sizes.select(F.col("topic").alias("topic_b"), F.col("n_users").alias("n_b"))
    return (
        shared.join(sa, "topic_a")
        .join(sb, "topic_b")
        .select(
            "topic_a",
            "topic_b",
            "n_shared",
            (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("jaccard"),
        )
    )


def linked_domains_per_claim(posts: DataFrame) -> DataFrame:
    """Web domains linked per claim, with link and post counts."""
    links = F.from_json(F.col("url_list"), "array<struct<url: string, expanded_url: string>>")
    exploded = posts.select("topic", "tweet_id", F.explode(links).alias("link"))
    address = F.coalesce(F.col("link.expanded_url"), F.col("link.url"))
    with_domain = exploded.filter(address.isNotNull() & address.contains("://")).withColumn("domain", url_host(address))
    return with_domain.groupBy("topic", "domain").agg(
        F.count(F.lit(1)).alias("n_links"), F.count_distinct("tweet_id").alias("n_posts")
    )


def claim_first_posts(posts: DataFrame) -> DataFrame:
    """Each claim's earliest dated post or posts (ties all kept); needs ``created_utc``."""
    dated = posts.filter(F.col("created_utc").isNotNull())
    w = Window.partitionBy("topic").orderBy("created_utc")
    return (
        dated.withColumn("_rk", F.rank().over(w))
        .filter(F.col("_rk") == 1)
        .select("topic", "tweet_id", "user_id", "created_utc")
    )


def claim_velocity(posts: DataFrame, hours: int = 48) -> DataFrame:
    """Posts per hour in the first ``hours`` hours after each claim's first dated post.

    ``hour_offset`` 0 is the hour starting at the claim's earliest instant;
    hours without posts have no row; ``cum_posts`` is the running total.
    Needs ``created_utc``. The earliest instant per claim is one row per
    claim, joined back on the claim.
    """
    dated = posts.filter(F.col("created_utc").isNotNull())
    first = dated.groupBy("topic").agg(F.min("created_utc").alias("first_utc"))
    hour = F.lit(3_600_000_000)
    offset = F.floor((F.unix_micros("created_utc") - F.unix_micros("first_utc")) / hour).cast("int")
    early = dated.join(first, "topic").withColumn("hour_offset", offset).filter(F.col("hour_offset") < hours)
    hourly = early.groupBy("topic", "hour_offset").agg(F.count(F.lit(1)).alias("n_posts"))
    running = Window.partitionBy("topic").orderBy("hour_offset").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("cum_posts", F.sum("n_posts").over(running))


def claim_language_mix(posts: DataFrame) -> DataFrame:
    """Posts and accounts per claim and post language (needs ``lang``).

    A missing language is its own group (null); each claim's shares sum to 1.
    """
    counts = posts.groupBy("topic", "lang").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("user_id").alias("n_users")
    )
    # A claim has at most one row for each language here.
    total = F.sum("n_posts").over(Window.partitionBy("topic"))
    return counts.select("topic", "lang", "n_posts", "n_users", (F.col("n_posts") / total).alias("share"))


def claim_waves(posts: DataFrame, silence: int = 14 * 86_400) -> DataFrame:
    """Each claim's posts in waves parted by more than ``silence`` seconds, with the accounts that are new in each.

    ``posts`` has topic, user_id and created_utc. Posts are first summed up by
    day, so a claim's days, not its posts, are put in order (silences are at
    least a day).
    """
    dated = posts.where("created_utc is not null").withColumn("day", F.floor(F.unix_seconds("created_utc") / 86_400))
    days = dated.groupBy("topic", "day").agg(
        F.min("created_utc").alias("first"), F.max("created_utc").alias("last"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("topic").orderBy("day")
    silent = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > silence * 1_000_000
    days = days.withColumn("starts", F.coalesce(silent, F.lit(True)).cast("int")).withColumn("wave", F.sum("starts").over(order).cast("int"))
    waves = days.groupBy("topic", "wave").agg(F.min("first").alias("start_utc"), F.max("last").alias("end_utc"), F.sum("n").alias("n_posts"))
    active = dated.select("topic", "day", "user_id").distinct().join(days.select("topic", "day", "wave"), ["topic", "day"])
    users = active.groupBy("topic", "wave").agg(F.count_distinct("user_id").alias("n_users"))
    new = active.groupBy("topic", "user_id").agg(F.min("wave").alias("wave")).groupBy("topic", "wave").agg(F.count(F.lit(1)).alias("n_new_users"))
    return (
        waves.join(users, ["topic", "wave"])
        .join(new, ["topic", "wave"], "left")
        .select("topic", "wave", "start_utc", "end_utc", "n_posts", "n_users", F.coalesce("n_new_users", F.lit(0)).cast("long").alias("n_new_users"))
    )


def claim_search_terms(posts: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each claim's posts that its search query (topic, query) lacks.

    A word's score is a * ln(a * N / (T * d)): a of the claim's T posts have
    it, and d of all N posts.
    """
    words = posts.where("type = 'post'").select("topic", distinct_words(F.col("body")).alias("words")).checkpoint()
    sizes = words.groupBy("topic").agg(F.count(F.lit(1)).alias("in_topic"))
    here = words.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n_posts"))
    everywhere = here.groupBy("word").agg(F.sum("n_posts").alias("in_all"))
    known = queries.select(F.col("topic").cast("string").alias("topic"), F.explode(distinct_words(F.col("query"))).alias("word")).distinct()
    a = F.col("n_posts")
    score = a * F.log(a * F.lit(words.count()) / (F.col("in_topic") * F.col("in_all")))
    scored = here.join(everywhere, "word").join(sizes, "topic").join(known, ["topic", "word"], "left_anti").withColumn("score", score)
    top = top_per_topic(scored.where("score > 1e-9"), k, [F.round("score", 9).desc(), F.col("word").asc()])
    return top.select("topic", "word", "n_posts", "score")


def spread_by_rating(claims: DataFrame, matches: DataFrame) -> DataFrame:
    """Per rating: its claims, those that any post matches, and the posts and accounts they reached.

    ``claims`` has (headline, rating), ``matches`` (headline, ratings, tweet_id,
    user_id), each pair of headline and post once, with a list of structs of the
    headline's ratings. A post that matches several claims of a rating counts
    once in n_posts, and once for each claim in mean_posts. Claims without a
    rating are a group of their own.
    """
    pairs = matches.select(F.explode("ratings.rating").alias("rating"), "headline", "tweet_id", "user_id")
    # One pass counts the pairs by claim and by post, so that no pair is shuffled; a row has either a headline or a post.
    counts = pairs.groupingSets([["rating", "headline"], ["rating", "tweet_id", "user_id"]], "rating", "headline", "tweet_id", "user_id")
    reached = counts.agg(F.count(F.lit(1)).alias("n_pairs")).select(
        "rating", "tweet_id", "user_id", F.when(F.col("headline").isNotNull(), F.col("n_pairs")).alias("n_matches"), F.lit(0).alias("claim")
    )
    none = F.lit(None)
    listed = claims.select("rating", none.cast("string").alias("tweet_id"), none.cast("string").alias("user_id"), none.cast("long").alias("n_matches"), F.lit(1).alias("claim"))
    return reached.unionByName(listed).groupBy("rating").agg(
        F.sum("claim").alias("n_claims"),
        F.count("n_matches").alias("n_found"),
        # Each post has one row for each rating by now.
        F.count("tweet_id").alias("n_posts"),
        F.count_distinct("user_id").alias("n_users"),
        (F.coalesce(F.sum("n_matches"), F.lit(0)) / F.sum("claim")).alias("mean_posts"),
    )
