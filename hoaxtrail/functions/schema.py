"""Schemas: the raw post as read from the feed, and the flat post table."""

from pyspark.sql.types import StringType, StructField, StructType

# Only the paths the jobs read. Every leaf is a string on purpose: Spark
# returns a number or an object found in a string field as its JSON text, so
# one schema accepts ``"topic": 2`` and ``"topic": "2"``, and hashtags that
# are plain strings or ``{"text": ...}`` objects.
POST_SCHEMA_DDL = (
    "id_str string, text string, created_at string, topic string, "
    "retweet_count string, lang string, "
    "user struct<id_str: string, screen_name: string, "
    "derived: struct<locations: array<struct<country_code: string, "
    "region: string, geo: struct<coordinates: array<string>>>>>>, "
    "entities struct<hashtags: array<string>, urls: string>, "
    "retweeted_status struct<id_str: string, user: struct<id_str: string>>"
)

# The post table: fourteen nullable strings, in storage order.
POST_COLUMNS = [
    "tweet_id",
    "body",
    "country_code",
    "geo_coordinates",
    "hashtags",
    "location",
    "original_status_url",
    "posted_time",
    "retweet_count",
    "status_url",
    "topic",
    "type",
    "url_list",
    "user_id",
]

POST_TABLE_SCHEMA = StructType([StructField(c, StringType(), True) for c in POST_COLUMNS])

# Fields a post must carry to be stored, in the order a reject names them.
REQUIRED_FIELDS = ["id_str", "text", "topic", "user.id_str"]

# Full names of the 50 US states and their postal codes, in alphabetical
# order. The District of Columbia and the territories are not included.
US_STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR",
    "California": "CA", "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE",
    "Florida": "FL", "Georgia": "GA", "Hawaii": "HI", "Idaho": "ID",
    "Illinois": "IL", "Indiana": "IN", "Iowa": "IA", "Kansas": "KS",
    "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS",
    "Missouri": "MO", "Montana": "MT", "Nebraska": "NE", "Nevada": "NV",
    "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM", "New York": "NY",
    "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH", "Oklahoma": "OK",
    "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT",
    "Vermont": "VT", "Virginia": "VA", "Washington": "WA", "West Virginia": "WV",
    "Wisconsin": "WI", "Wyoming": "WY",
}
