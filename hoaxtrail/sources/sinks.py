"""Writing messages and post tables.

``publish_messages`` sends one keyless UTF-8 JSON message per row. The
format is a parameter: ``kafka`` with its usual options on a cluster, or
``text`` (JSON lines in a folder) where no broker is reachable. Both take the
same single ``value`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoaxtrail.functions.schema import POST_COLUMNS
from hoaxtrail.sources.tables import new_run_dir
from hoaxtrail.sources.versions import VersionedTable

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def post_messages(posts: DataFrame) -> DataFrame:
    """(tweet_id, topic, value) with value the row as a JSON object of strings.

    All fourteen keys are always present; a null column is written as JSON
    null, never left out.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in POST_COLUMNS]), {"ignoreNullFields": "false"})
    return posts.select("tweet_id", "topic", value.alias("value"))


def publish_messages(messages: DataFrame, fmt: str = "text", options: dict | None = None) -> None:
    """Send the ``value`` column, one message per row, without a key."""
    options = dict(options or {})
    out = messages.select(F.col("value").cast("string").alias("value"))
    if fmt == "kafka":
        out = out.select(F.col("value").cast("binary").alias("value"))
    writer = out.write.format(fmt).options(**options)
    if fmt != "kafka":
        writer = writer.mode("errorifexists")
    writer.save()


def store_posts(posts: DataFrame, store: VersionedTable, stream: str, batch: int) -> None:
    """Append a stream's batch of posts to a post table, once however often the batch runs."""
    store.append(posts.select(*POST_COLUMNS), stream, batch)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a result as a new table; fails rather than replace an existing one."""
    df.write.format(fmt).mode("errorifexists").save(path)


def saved(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Later steps don't depend on the executors that made it, and its shuffle
    files go as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path, partitionBy=partition_by)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
