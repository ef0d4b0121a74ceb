"""Searching collected posts and stored search results.

Keyword matching compares *words*: punctuation deleted, lower-cased, runs of
letters and digits (see :func:`hoaxtrail.functions.text.words`). A post
matches a query when its words include every query word; a query without
words matches nothing.

Matching many claims at once is an equi-join, not a nested loop: each claim
picks its rarest words as anchors, posts that have one of them are found by a
join on the word, and only those candidates are compared in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoaxtrail.functions.text import distinct_words
from hoaxtrail.functions.timeparse import bound_instant, created_instant, parse_bound
from hoaxtrail.operators.posts import set_topic_column
from hoaxtrail.sources.sinks import saved

RESPONSE_BODY_DDL = "results array<string>, next string, error struct<message: string>"
PAGE_KEY = ["search_id", "page_no"]
#: Scores that fall short by less than this are rounded, not lower.
_ROUNDING = 1e-9
#: Up to so many claims are sent whole to all tasks, and no post is shuffled; with more, posts are sent to the claims' words.
FEW_CLAIMS = 100_000
#: With more claims, tasks know their join keys by hash values below this, so what is sent to all has a bound.
KEY_HASHES = 1 << 20


# ---------------------------------------------------------------- posts


def keyword_search(posts: DataFrame, query: str, text_col: str = "body") -> DataFrame:
    """Posts whose words include every word of ``query``."""
    # The query's words are a literal expression, folded to a constant.
    terms = distinct_words(F.lit(query))
    post_words = distinct_words(F.col(text_col))
    return posts.filter((F.size(terms) > 0) & (F.size(F.array_except(terms, post_words)) == 0))


def author_search(posts: DataFrame, screen_name: str) -> DataFrame:
    """Posts of one account, its screen name compared ignoring case (no trimming)."""
    return posts.filter(F.lower(F.col("screen_name")) == F.lower(F.lit(screen_name)))


def time_range(posts: DataFrame, start: str, end: str | None = None, instant_col: str = "created_utc") -> DataFrame:
    """Posts created in ``[start, end)`` UTC, or from ``start`` on without an end.

    Bounds are 12 digits ``yyyyMMddHHmm`` or 14 digits ``yyyyMMddHHmmss``;
    any other form raises ``ValueError``. Undated posts drop out.
    """
    lo = parse_bound(start)
    cond = F.col(instant_col) >= F.lit(lo)
    if end is not None:
        cond = cond & (F.col(instant_col) < F.lit(parse_bound(end)))
    return posts.filter(F.col(instant_col).isNotNull() & cond)


def claim_words(claims: DataFrame, claim_key: list[str]) -> DataFrame:
    """The distinct words of each claim's headline; a headline without words has no row."""
    words = claims.select(*claim_key, distinct_words(F.col("headline")).alias("claim_words"))
    return words.filter(F.size("claim_words") > 0)


def word_lists(posts: DataFrame, text_col: str = "body", post_columns: tuple[str, ...] = ()) -> DataFrame:
    """Each post's id and distinct words (``post_words``), written once: the texts are split into words once."""
    joined = F.array_join(distinct_words(F.col(text_col)), " ").alias("joined")
    texts = saved(posts.select("tweet_id", *post_columns, joined), "post_words")
    return texts.select("tweet_id", *post_columns, F.split("joined", " ").alias("post_words"))


def word_counts(posts: DataFrame, claims: DataFrame) -> DataFrame:
    """(word, n_posts): how many posts have each word of any claim; 0 for a word that none has."""
    known = claims.select(F.explode("claim_words").alias("word")).distinct()
    # Counted before the join, so that only one row for each word is shuffled.
    held = posts.select(F.explode("post_words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return known.join(held, "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n_posts"))


def numbered_words(posts: DataFrame, claims: DataFrame) -> DataFrame:
    """The claims' words with their counts and a number each, which takes less room than the word."""
    return saved(word_counts(posts, claims).withColumn("number", F.monotonically_increasing_id()), "claim_words")


def numbered_posts(posts: DataFrame, words: DataFrame) -> DataFrame:
    """The posts with the numbers of those of their words that any claim has; posts without such words drop out."""
    each = posts.withColumn("word", F.explode("post_words")).drop("post_words")
    kept = [c for c in each.columns if c != "word"]
    return each.join(words.select("word", "number"), "word").groupBy(*kept).agg(F.collect_list("number").alias("post_words"))


def sharing_posts(posts: DataFrame, claims: DataFrame, few: bool = False, any_claim: Column | None = None) -> DataFrame:
    """Pairs of a claim and a post that has one of the claim's ``anchors``, each pair once, with the post's words.

    A pair can be judged where it is found, so pairs are never shuffled: there
    may be far more of them than posts and claims. A ``few`` claims are sent to
    the posts. Otherwise a post is shuffled, with all of its words, once for each
    of them that is an anchor of any claim.

    With a condition ``any_claim`` on a pair, only the posts that have a claim
    meeting it are returned, once for each anchor at most. The search for each
    ends with the first such claim.
    """
    anchored = claims.withColumn("anchor", F.explode("anchors"))
    held = posts.withColumn("anchor", F.explode("post_words"))
    if few:
        anchored = F.broadcast(anchored)
    else:
        key_hash = F.pmod(F.xxhash64("anchor"), F.lit(KEY_HASHES)).alias("key_hash")
        # Words that only share an anchor's hash value find no claim in the join.
        keys = F.broadcast(anchored.select(key_hash).distinct())
        held = held.select("*", key_hash).join(keys, "key_hash", "left_semi").drop("key_hash")
    if any_claim is not None:
        anchored = anchored.withColumnRenamed("anchor", "claim_anchor")
        return held.join(anchored, (F.col("anchor") == F.col("claim_anchor")) & any_claim, "left_semi").drop("anchor")
    # A post with several anchors of a claim is found by each; the first counts.
    first = F.get(F.array_intersect("anchors", "post_words"), F.lit(0)) == F.col("anchor")
    return held.join(anchored, "anchor").where((F.size("anchors") == 1) | first).drop("anchor", "anchors")


def match_claims(
    posts: DataFrame, claims: DataFrame, text_col: str = "body", claim_key: list[str] | None = None, post_columns: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (claim, post) where the post's words include all the claim's words.

    ``claims`` has ``headline`` and the key columns (default page_id, rank);
    ``posts`` has one row per ``tweet_id``, the text column and any
    ``post_columns`` to return. Posts are found by each claim's rarest word, so
    a word that half of all posts have is a join key only for claims of such
    words alone.

    With an empty ``claim_key``, each post that matches any claim has one row.
    """
    claim_key = ["page_id", "rank"] if claim_key is None else claim_key
    known = claim_words(claims, claim_key)
    posts = word_lists(posts, text_col, post_columns)
    words = numbered_words(posts, known)
    few = known.count() <= FEW_CLAIMS
    word = "word" if few else "number"
    counted = known.withColumn("word", F.explode("claim_words")).join(words, "word")
    rarest_first = F.array_sort(F.collect_set(F.struct("n_posts", word))).alias("words")
    anchored = counted.groupBy(*claim_key, "claim_words").agg(rarest_first).where(F.col("words")[0]["n_posts"] > 0)
    anchored = anchored.select(*claim_key, F.col(f"words.{word}").alias("claim_words"), F.array(F.col("words")[0][word]).alias("anchors"))
    # Most posts with a claim's rarest word lack the next one, which is told much faster than comparing all words.
    next_word = F.array_contains("post_words", F.get("claim_words", F.lit(1)))
    matching = ((F.size("claim_words") == 1) | next_word) & (F.size(F.array_except("claim_words", "post_words")) == 0)
    posts = posts if few else numbered_posts(posts, words)
    if not claim_key:
        return sharing_posts(posts, anchored, few, any_claim=matching).select("tweet_id", *post_columns).distinct()
    return sharing_posts(posts, anchored, few).filter(matching).select(*claim_key, "tweet_id", *post_columns)


def paraphrase_matches(posts: DataFrame, claims: DataFrame, least_score: float = 0.7, claim_key: list[str] | None = None) -> DataFrame:
    """(claim, tweet_id, score) for posts that have most of a claim's words by weight, but not all.

    A word that few posts have weighs more: ln((posts + 1) / (posts with it + 1)).
    The score is the weight of the claim's words that the post has, divided by
    the weight of all of them. A post that reaches ``least_score`` can't lack
    all of the claim's rarest words that together outweigh the rest it may
    lack, so only these words are join keys.
    """
    claim_key = claim_key or ["page_id", "rank"]
    known = claim_words(claims, claim_key)
    posts = word_lists(posts)
    total = posts.count()
    numbers = numbered_words(posts, known)
    few = known.count() <= FEW_CLAIMS
    word = "word" if few else "number"
    weight = F.log((F.lit(total) + 1) / (F.col("n_posts") + 1))
    weighed = known.withColumn("word", F.explode("claim_words")).join(numbers, "word")
    words = F.array_sort(F.collect_set(F.struct((-weight).alias("order"), word, weight.alias("weight"))))
    weighed = weighed.groupBy(*claim_key, "claim_words").agg(words.alias("words"))

    def summed(column) -> Column:
        return F.aggregate(column, F.lit(0.0), lambda total, w: total + w["weight"])

    spare = (1 - least_score) * F.col("total") + _ROUNDING
    before = F.transform("words", lambda w, i: F.struct(w[word].alias("word"), summed(F.slice("words", 1, i)).alias("heavier")))
    anchored = weighed.withColumn("total", summed(F.col("words"))).where("total > 0").select(
        *claim_key, "total", "words", F.filter(before, lambda w: w["heavier"] <= spare)["word"].alias("anchors")
    )
    held = F.filter("words", lambda w: F.array_contains("post_words", w[word]))
    return (
        sharing_posts(posts if few else numbered_posts(posts, numbers), anchored, few)
        .withColumn("held", held)
        .where(F.size("held") < F.size("words"))
        .select(*claim_key, "tweet_id", (summed(F.col("held")) / F.col("total")).alias("score"))
        .where(F.col("score") >= least_score - _ROUNDING)
    )


# ---------------------------------------------------------------- stored search pages


def stored_pages(responses: DataFrame) -> DataFrame:
    """One row per stored page, its body decoded; pages stored twice count once."""
    pages = responses.dropDuplicates(PAGE_KEY)
    return pages.withColumn("b", F.from_json("body", RESPONSE_BODY_DDL))


def search_results(pages: DataFrame) -> DataFrame:
    """One row per returned post, with page and 0-based position in the page."""
    return pages.select("search_id", "page_no", F.posexplode("b.results").alias("position", "post")).select(
        "search_id",
        "page_no",
        F.col("position").cast("int").alias("position"),
        F.get_json_object("post", "$.id_str").alias("tweet_id"),
        "post",
    )


def page_status(pages: DataFrame) -> DataFrame:
    """Paging status of every stored page: error, last, continued or pending."""
    tokens = (
        pages.filter(F.col("page_token").isNotNull())
        .select("search_id", F.col("page_token").alias("next"), F.lit(True).alias("next_stored"))
        .distinct()
    )
    with_next = pages.select("search_id", "page_no", F.col("b.next").alias("next"), "b").join(
        tokens, ["search_id", "next"], "left"
    )
    status = (
        F.when(F.col("b.results").isNull(), "error")
        .when(F.col("next").isNull(), "last")
        .when(F.col("next_stored"), "continued")
        .otherwise("pending")
    )
    return with_next.select(
        "search_id",
        "page_no",
        status.alias("status"),
        F.when(F.col("b.results").isNull(), F.col("b.error.message")).alias("error_message"),
        # Explicit, since size(null) is -1 when ANSI mode is off.
        F.when(F.col("b.results").isNotNull(), F.size("b.results")).cast("int").alias("n_results"),
    )


def next_page_links(pages: DataFrame) -> DataFrame:
    """(search_id, from_page, page_no): the stored page that each page's next token fetches."""
    links = pages.select(
        "search_id", F.col("page_no").alias("from_page"), F.col("b.next").alias("token")
    ).filter(F.col("token").isNotNull())
    targets = pages.filter(F.col("page_token").isNotNull()).select(
        "search_id", F.col("page_token").alias("token"), "page_no"
    )
    return links.join(targets, ["search_id", "token"]).select("search_id", "from_page", "page_no").distinct()


def _first_pages(pages: DataFrame) -> DataFrame:
    return (
        pages.filter((F.col("page_no") == 0) & F.col("page_token").isNull())
        .select("search_id", "page_no", F.lit(0).alias("hop"))
        .distinct()
    )


def _with_reach(pages: DataFrame, reached: DataFrame) -> DataFrame:
    return (
        pages.select("search_id", "page_no")
        .join(reached, ["search_id", "page_no"], "left")
        .select("search_id", "page_no", F.col("hop").isNotNull().alias("reachable"), F.col("hop").cast("int"))
    )


def page_chains(pages: DataFrame) -> DataFrame:
    """Which stored pages the next-page tokens reach from each search's first page, at which hop.

    Found by path doubling: round k knows the pages fewer than 2^k hops away
    and a jump table of all 2^k hops, and doubles both. Paths of L pages take
    about log2(L) rounds, also where a token fetches several stored pages.
    Each round is checkpointed.
    """
    links = next_page_links(pages).checkpoint()
    # known: (search_id, page_no, hop) for the pages within 2^k hops.
    known = _first_pages(pages).checkpoint()
    # jump: (search_id, from_page, page_no, span): page_no lies span hops after from_page.
    jump = links.withColumn("span", F.lit(1)).checkpoint()
    size_before = known.count()
    while True:
        ahead = (
            known.withColumnRenamed("page_no", "from_page")
            .join(jump, ["search_id", "from_page"])
            .select("search_id", "page_no", (F.col("hop") + F.col("span")).alias("hop"))
        )
        # A cycle revisits pages; each page keeps its first (smallest) hop.
        known = known.unionByName(ahead).groupBy("search_id", "page_no").agg(F.min("hop").alias("hop")).checkpoint()
        size = known.count()
        if size == size_before:
            break
        size_before = size
        jump = (
            jump.alias("a")
            .join(jump.alias("b"), (F.col("a.search_id") == F.col("b.search_id")) & (F.col("a.page_no") == F.col("b.from_page")))
            .select(
                F.col("a.search_id").alias("search_id"),
                F.col("a.from_page").alias("from_page"),
                F.col("b.page_no").alias("page_no"),
                (F.col("a.span") + F.col("b.span")).alias("span"),
            )
            .distinct()
            .checkpoint()
        )
    return _with_reach(pages, known)


def in_range(instant: Column, lo: Column, hi: Column) -> Column:
    """``lo <= instant < hi``, or ``lo <= instant`` when ``hi`` is null; undated is out."""
    return instant.isNotNull() & (instant >= lo) & (hi.isNull() | (instant < hi))


def request_bounds(requests: DataFrame) -> DataFrame:
    """Requests with parsed bounds; ``bounds_ok`` is false when a bound has another form.

    Author searches have no end bound, whatever their ``to_date`` holds.
    """
    lo = bound_instant(F.col("from_date"))
    end = F.when(F.col("kind") != "author", F.col("to_date"))
    return requests.withColumn("lo", lo).withColumn("hi", bound_instant(end)).withColumn(
        "bounds_ok", F.col("lo").isNotNull() & (end.isNull() | F.col("hi").isNotNull())
    )


def feed_messages_from_search(results: DataFrame, requests: DataFrame, kind: str, topic: int | None = None) -> DataFrame:
    """Search results of one kind turned into topic-tagged feed messages.

    Keyword searches keep posts inside the request's range on every page and
    take the request's topic; author searches keep the searched account's
    posts from the start date on and take the caller's ``topic``.
    """
    req = request_bounds(requests.filter(F.col("kind") == kind)).filter("bounds_ok")
    dated = results.withColumn("instant", created_instant(F.get_json_object("post", "$.created_at")))
    joined = dated.join(req.select("search_id", "query", "lo", "hi", F.col("topic").alias("req_topic")), "search_id")
    keep = in_range(F.col("instant"), F.col("lo"), F.col("hi"))
    if kind == "author":
        keep = keep & (F.lower(F.get_json_object("post", "$.user.screen_name")) == F.lower(F.col("query")))
        topic_value = F.lit(int(topic))
    else:
        topic_value = F.col("req_topic")
    kept = joined.filter(keep).withColumn("topic_value", topic_value.cast("long"))
    return kept.select(
        "search_id",
        "page_no",
        "position",
        "tweet_id",
        F.col("topic_value").cast("string").alias("topic"),
        set_topic_column(F.col("post"), F.col("topic_value")).alias("value"),
    )


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """One message feed from several, matched by column name; duplicates stay."""
    if not feeds:
        raise ValueError("merge_feeds needs at least one feed")
    merged = feeds[0]
    for f in feeds[1:]:
        merged = merged.unionByName(f)
    return merged


def search_coverage(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per request: stored pages, error and pending pages, results and results in range."""
    status = page_status(pages)
    per_page = status.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.count_if(F.col("status") == "pending").alias("n_pending"),
        F.coalesce(F.sum("n_results"), F.lit(0)).cast("long").alias("n_results"),
        F.max(F.col("status") == "last").alias("has_last"),
    )
    req = request_bounds(requests)
    instants = search_results(pages).select(
        "search_id", created_instant(F.get_json_object("post", "$.created_at")).alias("instant")
    )
    in_rng = (
        instants.join(req.select("search_id", "lo", "hi"), "search_id")
        .groupBy("search_id")
        .agg(F.count_if(in_range(F.col("instant"), F.col("lo"), F.col("hi"))).alias("n_in"))
    )
    out = req.join(per_page, "search_id", "left").join(in_rng, "search_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "search_id",
        "kind",
        F.coalesce("n_pages", zero).alias("n_pages"),
        F.coalesce("n_error", zero).alias("n_error"),
        F.coalesce("n_pending", zero).alias("n_pending"),
        F.coalesce("n_results", zero).alias("n_results"),
        F.when(F.col("bounds_ok"), F.coalesce("n_in", zero)).alias("n_in_range"),
        (
            F.coalesce(F.col("has_last"), F.lit(False))
            & (F.coalesce("n_error", zero) == 0)
            & (F.coalesce("n_pending", zero) == 0)
        ).alias("complete"),
    )
