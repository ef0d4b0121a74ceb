"""Post-level operators: normalized posts, latest versions and delivery checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoaxtrail.functions import post_fields as pf
from hoaxtrail.functions.schema import POST_COLUMNS
from hoaxtrail.sources.feed import (
    RECORD_KEY,
    STRICT_JSON,
    delivery_order,
    normalize_valid,
    normalized_records,
    spread_for_parsing,
    with_decoded,
    with_validation,
)


def normalize_posts(feed: DataFrame) -> DataFrame:
    """One row per valid record, keyed by partition and offset, with the 14 columns."""
    return normalize_valid(feed).drop("received_at")


def latest_by(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keep the latest delivery of each key (newest received_at, offset, partition).

    Written as ``row_number() = 1`` so Spark plans a partial group limit
    before the shuffle: each map task sends at most one row per key. Copies of
    one record tie exactly and are identical, so they need no separate pass.
    """
    return newest_of(rows, key, delivery_order())


def newest_of(rows: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key in the given order."""
    w = Window.partitionBy(*key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_valid_by(rows: DataFrame, key: list[str]) -> DataFrame:
    """Like :func:`latest_by` over rows carrying ``valid``: the latest *valid* row per key.

    Valid rows sort first within a key, and the validity filter is applied
    above the window, where the optimizer cannot move it down next to the
    JSON parse.
    """
    w = Window.partitionBy(*key).orderBy(F.col("valid").desc(), *delivery_order())
    ranked = rows.withColumn("_rn", F.row_number().over(w))
    return ranked.filter((F.col("_rn") == 1) & F.col("valid")).drop("_rn", "valid")


def collected_posts(feed: DataFrame, key: tuple[str, ...] = ("topic", "tweet_id"), extra: list[str] | None = None) -> DataFrame:
    """The collected posts: valid records, normalized, latest delivery per key.

    With the default key ``(topic, tweet_id)`` a post found for two claims
    is kept once per claim; with ``("tweet_id",)`` once overall, as a store
    keyed by tweet id would hold it. Columns: the 14 post-table columns,
    ``received_at``, ``msg_offset``, ``feed_partition`` and ``extra``.
    """
    return latest_valid_by(normalized_records(feed, extra=extra), list(key))


def latest_posts(feed: DataFrame) -> DataFrame:
    """The last write of each tweet id, as a store keyed by tweet id would hold it."""
    return collected_posts(feed, key=("tweet_id",)).select(*POST_COLUMNS)


def tag_topic(feed: DataFrame, topic: int) -> DataFrame:
    """Every record holding one JSON object, with its ``topic`` set to a number.

    Any earlier topic is replaced; every other field, known or unknown, is
    kept. The object goes through Spark's variant type, so no field list is
    needed.

    Records without a value are dropped above the shuffle that collapses
    copies: a filter right over the tagging would repeat it for each record.
    """
    text = F.when(F.col("is_object"), F.col("value_text")).alias("text")
    texts = with_decoded(spread_for_parsing(feed)).select(*RECORD_KEY, text)
    parts = texts.withColumn("without", without_topic(F.col("text")))
    tagged = parts.select(*RECORD_KEY, set_topic(F.col("text"), topic, F.col("without")).alias("value"))
    return tagged.dropDuplicates(RECORD_KEY).filter("value is not null")


def set_topic(json_text, topic: int, without=None):
    """JSON text of an object with field ``topic`` set to the given number."""
    return set_topic_column(json_text, F.lit(int(topic)).cast("long"), without)


#: A field "topic" with a plain value, and the comma that parts it from its neighbour.
_TOPIC = r'"topic"\s*:\s*(?:null|true|false|-?[0-9.eE+-]+|"(?:[^"\\]++|\\.)*+")\s*'
_TOPIC_FIELD = rf"(?:,\s*{_TOPIC}(?=[,}}])|(?<=\{{)\s*{_TOPIC},?)"


def has_topic(json_text) -> Column:
    return F.array_contains(F.json_object_keys(json_text), "topic")


def without_topic(json_text) -> Column:
    """JSON text of an object without its field ``topic``, where that has a plain value."""
    return F.when(has_topic(json_text), F.regexp_replace(json_text, _TOPIC_FIELD, "")).otherwise(json_text)


def set_topic_column(json_text, topic, without=None):
    """JSON text of an object with field ``topic`` set to a numeric column, as its last field.

    All other text stays as it is, down to the spelling of numbers. Where the
    old topic can't be told from the text alone (it is an object, or deeper
    objects have a topic too), the object is read as ``map<string, variant>``,
    which keeps values but not their spelling. Variants can't hold an object
    with a repeated key; such text stays as it is and the last field counts.

    The text without its topic is needed several times. For many rows, put
    :func:`without_topic` in a column first and give that as ``without``, so
    that it is made once.
    """
    last = F.concat(F.lit('"topic":'), topic.cast("string"), F.lit("}"))
    without = without_topic(json_text) if without is None else without
    keys = F.json_object_keys(without)
    plain = ~F.array_contains(keys, "topic") & (~has_topic(json_text) | (F.regexp_count(json_text, F.lit(r'"topic"\s*:')) == 1))
    open_text = F.concat(F.regexp_replace(without, r"\}\s*$", ""), F.when(F.size(keys) > 0, ",").otherwise(""))
    as_map = F.map_filter(F.try_parse_json(json_text).cast("map<string,variant>"), lambda k, v: k != F.lit("topic"))
    tagged = F.to_json(F.map_concat(as_map, F.create_map(F.lit("topic"), topic.cast("variant"))))
    readable = F.from_json(json_text, "map<string,string>", STRICT_JSON).isNotNull()
    repeated = F.when(readable, F.concat(F.regexp_replace(json_text, r"\}\s*$", ","), last))
    return F.when(plain & topic.isNotNull(), F.concat(open_text, last)).otherwise(F.coalesce(tagged, repeated))


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Posts delivered in more than one record: record, topic and payload counts and times."""
    records = normalize_valid(feed, extra=["value_sha256"])
    return (
        records.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("topic").alias("n_topics"),
            F.count_distinct("value_sha256").alias("n_values"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("n_records") > 1)
    )


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Records per validation outcome and their share of all records."""
    checked = normalized_records(feed, extra=["reject_reason"]).dropDuplicates(["feed_partition", "msg_offset"])
    outcome = F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("outcome")
    counts = checked.groupBy(outcome).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.withColumn("share", F.col("n_records") / F.sum("n_records").over(Window.partitionBy()))


def post_history(feed: DataFrame) -> DataFrame:
    """Every version of each post per claim, with the time from and to which it was current.

    A delivery that changes nothing starts no version; one that goes back to
    earlier values does. URL lists are compared as JSON, not as text.
    """
    records = normalize_valid(feed)
    key = ["topic", "tweet_id"]
    order = Window.partitionBy(*key).orderBy("received_at", "msg_offset", "feed_partition")
    urls = F.coalesce(F.to_json(F.try_parse_json("url_list")), F.col("url_list"))
    state = F.struct(*(urls.alias(c) if c == "url_list" else F.col(c) for c in POST_COLUMNS))
    new = (F.row_number().over(order) == 1) | ~F.lag(state).over(order).eqNullSafe(state)
    versions = records.withColumn("_new", new).where("_new")
    by_version = Window.partitionBy(*key).orderBy("version")
    return versions.withColumn("version", F.row_number().over(order)).select(
        *POST_COLUMNS, "version", F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_version).alias("valid_to")
    )


def original_copies(feed: DataFrame) -> DataFrame:
    """The originals that retweets carry along, as collected posts: the newest copy per claim and tweet.

    A copy is read like a message of its own with the retweet's topic, so it
    must have an id, a text and an author.
    """
    records = normalized_records(feed, extra=["value_text"]).checkpoint()
    retweets = records.where("valid and type = 'retweet'")
    copy = set_topic(F.get_json_object("value_text", "$.retweeted_status"), 0).cast("binary")
    copies = retweets.select("feed_partition", "msg_offset", "received_at", copy.alias("value"), F.col("topic").alias("claim")).where("value is not null")
    read = with_validation(with_decoded(copies)).select(
        "feed_partition", "msg_offset", "received_at", "valid", "claim", *pf.post_table_columns(F.col("post"))
    )
    return latest_valid_by(read.withColumn("topic", F.col("claim")), ["topic", "tweet_id"]).select(*POST_COLUMNS)
