"""Jobs over stored fact-check pages: headlines, links, claims and matches.

Each takes ``(spark, tables_dir)``. The claims table is written once to a
fresh folder under the work root and read back, so the HTML is parsed once
per job and the plan after it starts from a stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoaxtrail.functions.timeparse import parse_bound
from hoaxtrail.operators import claims as cl
from hoaxtrail.operators import posts as po
from hoaxtrail.operators import search as se
from hoaxtrail.operators import spread as sp
from hoaxtrail.sources import sinks
from hoaxtrail.sources.tables import new_run_dir, read_table

# Base of the fact-check site's search URL.
DEFAULT_SEARCH_BASE = "https://factcheck.example/"
# Range searched for posts about a page's lead claim, as the search service takes it.
LEAD_CLAIM_FROM = "201601300000"
LEAD_CLAIM_TO = "201612310000"
# Messages with the same post follow each other and differ in the topic alone, so
# they take little room compressed. A compressed file is read by one task: many
# small files let many tasks read.
COMPRESSED_MESSAGES = {"compression": "gzip", "maxRecordsPerFile": "200000"}


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "factcheck_pages")


def page_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.with_page_parts(pages(spark, tables_dir))


def page_headlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim headline on each stored page, raw and uncapped, in document order."""
    return cl.page_headlines(page_parts(spark, tables_dir))


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of each page's first result list, in document order, nulls kept."""
    return cl.page_links(page_parts(spark, tables_dir))


def search_url(spark: SparkSession, tables_dir: str, base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """The site's search URL for every stored search term."""
    return cl.search_urls(pages(spark, tables_dir), base)


def extract_claims(spark: SparkSession, tables_dir: str, num: int = cl.DEFAULT_CLAIMS) -> DataFrame:
    """Write the claims table (top ``num`` per page) and return it as stored."""
    path = new_run_dir(spark, "claims")
    sinks.write_table(cl.claim_pairs(page_parts(spark, tables_dir), num), path)
    return spark.read.parquet(path)


def claims_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's top five claims as (page_id, rank, headline, link), written as a table."""
    return extract_claims(spark, tables_dir)


def lead_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's first claim as the keyword query of its topic."""
    return cl.lead_claim(extract_claims(spark, tables_dir))


def posts_by_tweet(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Collected posts, one per tweet id (latest delivery)."""
    return po.collected_posts(read_table(spark, tables_dir, "feed_messages"), key=("tweet_id",), extra=extra)


def match_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted claim matched against all collected posts by keyword containment."""
    return se.match_claims(posts_by_tweet(spark, tables_dir), extract_claims(spark, tables_dir))


def paraphrase_matches(spark: SparkSession, tables_dir: str, least_score: float = 0.7) -> DataFrame:
    """Posts that have most of a claim's distinctive words but not all: reworded versions that keyword search misses."""
    return se.paraphrase_matches(posts_by_tweet(spark, tables_dir), extract_claims(spark, tables_dir), least_score)


def unmatched_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected posts that match no extracted claim, with their topic."""
    # Read twice below (matching and the anti-join): written once.
    posts = posts_by_tweet(spark, tables_dir).select("tweet_id", "topic", "body").checkpoint()
    # A post may match very many claims: one is enough.
    matched = se.match_claims(posts, extract_claims(spark, tables_dir), claim_key=[])
    return posts.join(matched, "tweet_id", "left_anti").select("tweet_id", "topic")


def claims_without_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted claims that no collected post matches."""
    claims = extract_claims(spark, tables_dir)
    # Distinct before the join: a claim may match very many posts.
    matched = se.match_claims(posts_by_tweet(spark, tables_dir), claims).select("page_id", "rank").distinct()
    return claims.join(matched, ["page_id", "rank"], "left_anti").select("page_id", "rank", "headline")


def publish_claim_posts(
    spark: SparkSession, tables_dir: str, messages_dir: str, start: str = LEAD_CLAIM_FROM, end: str = LEAD_CLAIM_TO
) -> DataFrame:
    """Publish each post that matches a page's lead claim within the search range, and return the matches.

    A match becomes one keyless JSON message: the post as delivered, its topic
    replaced by the page id.
    """
    parse_bound(start), parse_bound(end)
    path = new_run_dir(spark, "claim_to_posts")
    # Read twice below (matching and the join back to the text): written once.
    found = se.time_range(posts_by_tweet(spark, tables_dir, extra=["created_utc", "value_text"]), start, end)
    sinks.write_table(found.select("tweet_id", "body", "value_text"), f"{path}/posts")
    posts = spark.read.parquet(f"{path}/posts")
    leads = cl.lead_claim(extract_claims(spark, tables_dir)).select(
        F.col("topic").alias("page_id"), F.lit(1).alias("rank"), F.col("query").alias("headline")
    )
    # A post may match very many claims: its text is kept once, beside the list of their pages.
    pages_of = se.match_claims(posts, leads).groupBy("tweet_id").agg(F.collect_list("page_id").alias("page_ids"))
    sinks.write_table(posts.join(pages_of, "tweet_id"), f"{path}/matches")
    matches = spark.read.parquet(f"{path}/matches").withColumn("page_id", F.explode("page_ids"))
    messages = matches.select(po.set_topic_column(F.col("value_text"), F.col("page_id")).alias("value"))
    sinks.publish_messages(messages, "text", {"path": messages_dir} | COMPRESSED_MESSAGES)
    return matches.select(F.col("page_id").cast("string").alias("topic"), "tweet_id", F.col("body").alias("text"))


def claim_to_posts(spark: SparkSession, tables_dir: str, start: str = LEAD_CLAIM_FROM, end: str = LEAD_CLAIM_TO) -> DataFrame:
    """Posts matching each page's lead claim within the search range, tagged with that page and published."""
    return publish_claim_posts(spark, tables_dir, new_run_dir(spark, "claim_messages"), start, end)


def claim_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words most typical of each claim's posts that its search query lacks, to widen the search."""
    return sp.claim_search_terms(po.collected_posts(read_table(spark, tables_dir, "feed_messages")), lead_claim(spark, tables_dir))


def spread_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far claims spread by the fact-checkers' rating: claims, posts and accounts per rating."""
    # Read twice below: written once.
    claims = cl.rated_claims(page_parts(spark, tables_dir)).checkpoint()
    # In structs, since a list keeps no nulls and a claim may lack a rating.
    rated = claims.groupBy("headline").agg(F.collect_list(F.struct("rating")).alias("ratings"))
    matches = se.match_claims(posts_by_tweet(spark, tables_dir), rated, claim_key=["headline", "ratings"], post_columns=("user_id",))
    return sp.spread_by_rating(claims, matches)
