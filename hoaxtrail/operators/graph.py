"""The retweet graph: chains of retweets, account influence and communities.

All three are iterative Spark jobs. Each round is a join and an aggregate
over the whole graph, never a walk on the driver. The state between rounds
is cut with ``DataFrame.checkpoint()`` (the session's checkpoint folder),
so a lost executor recomputes at most the rounds since the last cut.

Hubs are expected (one post retweeted across the whole feed, one account
writing a tenth of the posts). Edges are aggregated per pair before any
join, and the joins rely on adaptive execution to split skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoaxtrail.operators.retweets import originals


def retweet_links(posts: DataFrame) -> DataFrame:
    """(topic, tweet_id, next_id) for every retweet naming its original."""
    return posts.filter((F.col("type") == "retweet") & F.col("original_status_url").isNotNull()).select(
        "topic", "tweet_id", F.col("original_status_url").alias("next_id")
    )


def retweet_roots(posts: DataFrame) -> DataFrame:
    """Follow each retweet's chain of originals to its root, counting hops.

    Pointer jumping: every retweet row keeps a pointer and a hop count. A
    row is *done* once its pointer is not itself a retweet row of the claim
    (the root: a plain post, or a post never collected). Each round moves
    only the rows not yet done, replacing the pointer by the pointer's
    pointer and adding its hops, so a chain of length L resolves in about
    log2(L) rounds, and rows that point straight at a popular original drop
    out after the first. A round that leaves the number of unresolved rows
    unchanged means the rest lead into a cycle; their root and depth are
    null.
    """
    links = retweet_links(posts)
    domain = links.select("topic", F.col("tweet_id").alias("ptr"), F.lit(True).alias("is_retweet_row"))
    state = (
        links.select("topic", "tweet_id", F.col("next_id").alias("ptr"), F.lit(1).alias("hops"))
        .join(domain, ["topic", "ptr"], "left")
        .select("topic", "tweet_id", "ptr", "hops", F.col("is_retweet_row").isNull().alias("done"))
        .checkpoint()
    )
    active_before = None
    while True:
        active = state.filter(~F.col("done")).count()
        if active == 0 or active == active_before:
            break
        active_before = active
        lookup = state.select(
            "topic",
            F.col("tweet_id").alias("ptr"),
            F.col("ptr").alias("jump_ptr"),
            F.col("hops").alias("jump_hops"),
            F.col("done").alias("jump_done"),
        )
        moved = state.filter(~F.col("done")).join(lookup, ["topic", "ptr"]).select(
            "topic",
            "tweet_id",
            F.col("jump_ptr").alias("ptr"),
            (F.col("hops") + F.col("jump_hops")).alias("hops"),
            F.col("jump_done").alias("done"),
        )
        state = state.filter("done").unionByName(moved).checkpoint()
    return state.select(
        "topic",
        "tweet_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("depth"),
    )


def retweet_depth_profile(roots: DataFrame) -> DataFrame:
    """Retweets per claim by the depth of their chain, and the roots they lead to.

    Takes the output of :func:`retweet_roots`; rows in a cycle (null depth)
    are left out. Depth 1 retweets an original directly; deeper ones retweet
    a retweet.
    """
    return (
        roots.filter(F.col("depth").isNotNull())
        .groupBy("topic", "depth")
        .agg(F.count(F.lit(1)).alias("n_retweets"), F.count_distinct("root_id").alias("n_roots"))
    )


def account_edges(posts: DataFrame) -> DataFrame:
    """(src, dst, w): retweets from the retweeting account to the original's author.

    Only retweets whose original was collected in the same claim count;
    self-edges are dropped. Retweets are counted per original before the
    join, so a viral original joins once per retweeting account.
    """
    per_original = (
        posts.filter((F.col("type") == "retweet") & F.col("original_status_url").isNotNull())
        .groupBy("topic", F.col("original_status_url").alias("original_id"), F.col("user_id").alias("src"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return (
        per_original.join(originals(posts), ["topic", "original_id"])
        .select("src", F.col("original_user_id").alias("dst"), "w")
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.sum("w").alias("w"))
    )


def influence_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 400, check_every: int = 10) -> DataFrame:
    """Stationary rank of a random walk over weighted edges (PageRank).

    score(v) = (1-d)/N + d * (sum_u score(u) w(u,v)/W(u) + sum_{u dangling} score(u)/N),
    over the N nodes that have an edge. With uniform teleport and uniform
    spreading of dangling mass, that vector is proportional to the solution
    of y = (1-d)/N + d * M y, where M has no dangling term. So a round is one
    join and one aggregate, with no global scalar, and the result is y
    scaled to sum to 1. Every ``check_every`` rounds y is checkpointed and
    the rounds stop once it moved less than ``tol`` (L1) since the last cut.
    """
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("user_id"), F.lit(0.0).alias("score"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")).checkpoint()
    zero_in = nodes.select("node", F.lit(0.0).alias("c"))
    base = (1 - damping) / n

    def step(y: DataFrame) -> DataFrame:
        moved = trans.join(y.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.col("y") * F.col("p")).alias("c")
        )
        return moved.unionByName(zero_in).groupBy("node").agg(
            (F.lit(base) + F.lit(damping) * F.sum("c")).alias("y")
        )

    y = nodes.select("node", F.lit(1.0 / n).alias("y")).checkpoint()
    done = 0
    while done < max_iter:
        prev = y
        for _ in range(check_every):
            y = step(y)
        y = y.checkpoint()
        done += check_every
        delta = y.join(prev.withColumnRenamed("y", "y0"), "node").agg(F.sum(F.abs(F.col("y") - F.col("y0")))).first()[0]
        if delta is None or delta < tol:
            break
    total = y.agg(F.sum("y")).first()[0]
    return y.select(F.col("node").alias("user_id"), (F.col("y") / F.lit(total)).alias("score"))


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of an edge (src, dst): label is the smallest node that a path reaches.

    Each round first hangs a node's larger neighbours below its smallest one,
    then its smaller neighbours (large-star and small-star steps). Paths
    shrink by a constant factor, so the rounds grow like the logarithm of the
    longest one. They end when the edges no longer change, and then all point
    at their component's smallest node.
    """
    bigger, smaller = F.greatest("src", "dst"), F.least("src", "dst")
    stars = edges.select(bigger.alias("node"), smaller.alias("label")).distinct().checkpoint()
    loops = stars.where("node = label")
    stars = stars.where("node != label")
    before = None
    while True:
        both = stars.union(stars.select("label", "node"))
        least = both.groupBy("node").agg(F.least(F.min("label"), F.first("node")).alias("least"))
        large = both.where("label > node").join(least, "node").select(F.col("label").alias("node"), F.col("least").alias("label"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("label").alias("least"))
        small = large.join(lowest, "node")
        small = small.select("node", F.col("least").alias("label")).union(
            small.where("label != least").select(F.col("label").alias("node"), F.col("least").alias("label"))
        )
        stars = small.distinct().checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "label"))).first()
        if state == before:
            break
        before = state
    return stars.union(stars.select("label", "label")).union(loops).distinct()


def communities(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph, each named by its smallest member."""
    labels = components(edges).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_id"), F.col("label").alias("component_id"), "component_size"
    )
