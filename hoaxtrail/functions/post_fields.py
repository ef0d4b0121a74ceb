"""Post-table fields as Column expressions over a decoded post struct.

Each function takes the struct produced by ``from_json(value, POST_SCHEMA_DDL)``
and returns one string column of the post table. All of them are native Spark
expressions, so a projection of the fourteen columns stays inside whole-stage
code generation with no Python worker.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoaxtrail.functions.schema import US_STATE_CODES
from hoaxtrail.functions.timeparse import created_instant, written_date, written_hour

UNKNOWN_POINT = "0 0"


def first_location(post: Column) -> Column:
    """The author's first derived location; later ones are never used.

    ``get`` returns null for an empty or absent list instead of failing.
    """
    return F.get(post["user"]["derived"]["locations"], 0)


def tweet_id(post: Column) -> Column:
    return post["id_str"]


def body(post: Column) -> Column:
    return post["text"]


def user_id(post: Column) -> Column:
    return post["user"]["id_str"]


def screen_name(post: Column) -> Column:
    return post["user"]["screen_name"]


def topic(post: Column) -> Column:
    """The topic as text; 2 and "2" both give "2"."""
    return post["topic"]


def post_type(post: Column) -> Column:
    """'retweet' when retweeted_status is an object, even ``{}``; else 'post'."""
    return F.when(post["retweeted_status"].isNotNull(), F.lit("retweet")).otherwise(F.lit("post"))


def original_id(post: Column) -> Column:
    """Id of the retweeted post (an id, not a URL), null for plain posts."""
    return post["retweeted_status"]["id_str"]


def original_user_id(post: Column) -> Column:
    """Author of the retweeted post, null for plain posts."""
    return post["retweeted_status"]["user"]["id_str"]


def retweet_count(post: Column) -> Column:
    """The counter as text; missing stays null, it is not 0."""
    return post["retweet_count"]


def country_code(post: Column) -> Column:
    return first_location(post)["country_code"]


def geo_coordinates(post: Column) -> Column:
    """``"x y"`` when the first location has exactly two non-null values, else ``"0 0"``."""
    coords = first_location(post)["geo"]["coordinates"]
    pair = F.concat(F.get(coords, 0), F.lit(" "), F.get(coords, 1))
    return F.when(F.coalesce(F.size(coords), F.lit(0)) == 2, F.coalesce(pair, F.lit(UNKNOWN_POINT))).otherwise(
        F.lit(UNKNOWN_POINT)
    )


def state_map() -> Column:
    """The state names and codes as a literal map, folded to a constant by Catalyst."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(US_STATE_CODES.items())])


def state_code(post: Column) -> Column:
    """Postal code of the first location's region when it names a US state exactly, else ''.

    The lookup is case-sensitive and ignores the country.
    """
    return F.coalesce(F.try_element_at(state_map(), first_location(post)["region"]), F.lit(""))


def hashtags(post: Column) -> Column:
    """Tags joined by commas, in order, case and repeats kept; '' when none.

    A tag is a string or an object with a ``text`` field; nulls and objects
    without text are skipped. A string that only begins like an object is a tag.
    """
    tags = F.transform(
        post["entities"]["hashtags"],
        lambda h: F.when(F.json_object_keys(h).isNotNull(), F.get_json_object(h, "$.text")).otherwise(h),
    )
    return F.coalesce(F.array_join(F.filter(tags, lambda t: t.isNotNull()), ","), F.lit(""))


def url_list(post: Column) -> Column:
    """The URL list as JSON text, null when absent."""
    return post["entities"]["urls"]


def posted_time(post: Column) -> Column:
    """``yyyy-MM-dd`` in the timestamp's own offset, null when unparseable."""
    return written_date(post["created_at"])


def created_utc(post: Column) -> Column:
    return created_instant(post["created_at"])


def posted_hour(post: Column) -> Column:
    return written_hour(post["created_at"])


def post_table_columns(post: Column) -> list[Column]:
    """The fourteen post-table columns, in storage order."""
    return [
        tweet_id(post).alias("tweet_id"),
        body(post).alias("body"),
        country_code(post).alias("country_code"),
        geo_coordinates(post).alias("geo_coordinates"),
        hashtags(post).alias("hashtags"),
        state_code(post).alias("location"),
        original_id(post).alias("original_status_url"),
        posted_time(post).alias("posted_time"),
        retweet_count(post).alias("retweet_count"),
        F.lit(None).cast("string").alias("status_url"),
        topic(post).alias("topic"),
        post_type(post).alias("type"),
        url_list(post).alias("url_list"),
        user_id(post).alias("user_id"),
    ]
