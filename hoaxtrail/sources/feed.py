"""The post feed: records as landed from the message broker, decoded once.

A feed record is ``(feed_partition, msg_offset, received_at, value)`` with a
UTF-8 JSON post in ``value``. Records may be stored more than once (equal
rows with the same partition and offset); they are one record.

Everything here is one narrow projection over the scan: the JSON is parsed
once with a schema holding only the fields the jobs read, and every output
column is a native expression over that struct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoaxtrail.functions import post_fields as pf
from hoaxtrail.functions.schema import POST_SCHEMA_DDL

RECORD_KEY = ["feed_partition", "msg_offset"]
PARSE_PARTITIONS = "spark.hoaxtrail.parse.partitions"
STRICT_JSON = {"allowSingleQuotes": "false"}
#: Reads no field, and only keeps the text of a malformed object.
_MALFORMED = "_none string, _corrupt_record string"
#: An object is empty or begins with a key in double quotes.
OBJECT_START = r'^[ \t\r\n]*\{[ \t\r\n]*["}]'


def delivery_order() -> list[Column]:
    """Later deliveries first: newest broker time, then highest offset, then partition."""
    return [F.col("received_at").desc(), F.col("msg_offset").desc(), F.col("feed_partition").desc()]


def read_messages(spark, fmt: str = "kafka", options: dict | None = None, schema=None) -> DataFrame:
    """Subscribe to the post feed as a stream of records.

    ``fmt="kafka"`` takes the usual options (``kafka.bootstrap.servers``,
    ``subscribe``) and yields its ``value``, ``partition``, ``offset`` and
    ``timestamp`` as the feed columns. Any file format (``parquet``,
    ``text``) reads landed records instead; ``text`` gives one JSON message
    per line as ``value``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    stream = reader.load()
    if fmt == "kafka":
        return stream.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("feed_partition"),
            F.col("timestamp").alias("received_at"),
            F.col("value"),
        )
    if fmt == "text":
        return stream.select(
            F.lit(None).cast("long").alias("msg_offset"),
            F.lit(None).cast("int").alias("feed_partition"),
            F.current_timestamp().alias("received_at"),
            F.col("value").cast("binary").alias("value"),
        )
    return stream


def feed_records(feed: DataFrame) -> DataFrame:
    """One row per record: copies stored under the same partition and offset collapse."""
    return feed.dropDuplicates(RECORD_KEY)


def spread_for_parsing(feed: DataFrame) -> DataFrame:
    """Deal raw records round-robin before the JSON parse when the session asks for it.

    Parsing dominates the cost of every feed job. A large feed scans as many
    splits as it has row groups, which is plenty. For a feed stored as one row
    group, set ``spark.hoaxtrail.parse.partitions`` to the number of cores.
    """
    partitions = feed.sparkSession.conf.get(PARSE_PARTITIONS, "")
    return feed.repartition(int(partitions)) if partitions and not feed.isStreaming else feed


def value_text(value: Column) -> Column:
    """The message bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_json_object(value: Column, text: Column) -> Column:
    """True when the bytes are valid UTF-8 holding exactly one JSON object.

    Surrounding white space is allowed, a leading byte-order mark is not.
    Put in front of another element of an array, one object makes two elements;
    content after it breaks the array or makes more.
    """
    return (
        F.coalesce(F.is_valid_utf8(value.cast("string")), F.lit(False))
        & F.coalesce(text.rlike(OBJECT_START), F.lit(False))
        & F.from_json(text, _MALFORMED, STRICT_JSON)["_corrupt_record"].isNull()
        & F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))
    )


def with_decoded(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``value_text``, ``is_object`` and the parsed ``post`` struct.

    ``post`` is null when the record is not one JSON object, so no field of
    a malformed record leaks through.
    """
    value = F.col(value_col)
    return (
        records.withColumn("value_text", value_text(value))
        .withColumn("is_object", is_json_object(value, F.col("value_text")))
        .withColumn(
            "post",
            F.when(F.col("is_object"), F.from_json(F.col("value_text"), POST_SCHEMA_DDL, STRICT_JSON)),
        )
    )


def reject_reason(post: Column, is_object: Column) -> Column:
    """The first required field that is absent or null, in the order
    id_str, text, topic, user.id_str; 'id_str' when the value is not one JSON
    object; null for a valid post."""
    return (
        F.when(~is_object, F.lit("id_str"))
        .when(pf.tweet_id(post).isNull(), F.lit("id_str"))
        .when(pf.body(post).isNull(), F.lit("text"))
        .when(pf.topic(post).isNull(), F.lit("topic"))
        .when(pf.user_id(post).isNull(), F.lit("user.id_str"))
    )


def with_validation(decoded: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and ``valid`` to a decoded feed."""
    return decoded.withColumn("reject_reason", reject_reason(F.col("post"), F.col("is_object"))).withColumn(
        "valid", F.col("reject_reason").isNull()
    )


def decode_posts(records: DataFrame) -> DataFrame:
    """The post fields the jobs read, beside the raw text, one row per input row."""
    post = F.col("post")
    return with_decoded(records).select(
        "feed_partition",
        "msg_offset",
        "received_at",
        "value_text",
        "is_object",
        pf.tweet_id(post).alias("id_str"),
        pf.body(post).alias("text"),
        post["created_at"].alias("created_at"),
        pf.topic(post).alias("topic"),
        pf.retweet_count(post).alias("retweet_count"),
        pf.user_id(post).alias("user_id"),
        pf.screen_name(post).alias("screen_name"),
        pf.original_id(post).alias("original_id"),
    )


def validate_posts(records: DataFrame) -> DataFrame:
    """Valid flag and reject reason per record. Never fails on a bad record."""
    return with_validation(with_decoded(records)).select("feed_partition", "msg_offset", "valid", "reject_reason")


def normalized_records(feed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every input row with ``valid`` and the fourteen post-table columns.

    Invalid rows are kept (their columns are mostly null) so that callers
    filter on ``valid`` *above* their shuffle. A filter placed right over
    the decoding would be pushed below it by the optimizer, with the JSON
    parse copied into the filter condition, so each record would be parsed
    twice. The record key and delivery-order columns come first; ``extra``
    names more columns to keep: any of ``value``, ``value_text``,
    ``value_sha256``, ``reject_reason``, ``created_utc``, ``posted_hour``, ``screen_name``,
    ``original_user_id``, ``lang``.
    """
    checked = with_validation(with_decoded(spread_for_parsing(feed)))
    post = F.col("post")
    derived = {
        "created_utc": pf.created_utc(post).alias("created_utc"),
        "posted_hour": pf.posted_hour(post).alias("posted_hour"),
        "screen_name": pf.screen_name(post).alias("screen_name"),
        "original_user_id": pf.original_user_id(post).alias("original_user_id"),
        "lang": post["lang"].alias("lang"),
        "value_sha256": F.sha2("value", 256).alias("value_sha256"),
    }
    keep = [derived.get(c, F.col(c)) for c in (extra or [])]
    return checked.select(
        "feed_partition", "msg_offset", "received_at", "valid", *pf.post_table_columns(post), *keep
    )


def normalize_valid(feed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per valid record (copies collapsed), with the fourteen columns.

    The JSON is parsed once, before the shuffle that collapses copies; the
    validity filter sits above that shuffle.
    """
    rows = normalized_records(feed, extra).dropDuplicates(RECORD_KEY)
    return rows.filter(F.col("valid")).drop("valid")
