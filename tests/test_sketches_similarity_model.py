"""Approximate measures within their bounds, near-duplicates and the topic model."""

import itertools
import math

from pyspark.sql import functions as F

from hoaxtrail.operators import similarity as sm
from hoaxtrail.operators import sketches as sk
from hoaxtrail.operators import spread as sp
from hoaxtrail.plans import spread_jobs


def test_distinct_users_within_two_percent(spark, sf001):
    posts = spread_jobs.claim_posts(spark, sf001).cache()
    exact = {(r[0], r[1], r[2]): (r[3], r[5]) for r in sp.spread_by_state_day(posts).collect()}
    approx = {(r[0], r[1], r[2]): (r[3], r[4]) for r in sk.approx_users_by_state_day(posts).collect()}
    assert set(exact) == set(approx)
    for k, (n, users) in exact.items():
        assert approx[k][0] == n and abs(approx[k][1] - users) <= 0.02 * users
    reach = {r["topic"]: r["n_users_approx"] for r in sk.approx_claim_reach(posts).collect()}
    for r in sp.claim_spread_summary(posts).collect():
        assert abs(reach[r["topic"]] - r["n_users"]) <= 0.02 * r["n_users"]


def test_sketch_accuracy_on_many_distinct_values(spark):
    df = spark.range(200_000).select(F.lit("1").alias("topic"), F.col("id").cast("string").alias("user_id"))
    est = sk.approx_claim_reach(df).first()["n_users_approx"]
    assert abs(est - 200_000) <= 0.02 * 200_000


def test_retweet_quantiles_within_rank_error(spark, sf001):
    posts = spread_jobs.claim_posts(spark, sf001)
    values = {}
    for r in posts.select("topic", "retweet_count").collect():
        if r["retweet_count"] is not None and r["retweet_count"].isdigit():
            values.setdefault(r["topic"], []).append(int(r["retweet_count"]))
    for r in sk.approx_retweet_quantiles(posts).collect():
        vs = sorted(values[r["topic"]])
        n = len(vs)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [k + 1 for k, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def shingle_set(text):
    from hoaxtrail.functions.text import STRIPPED_MARKS
    import regex

    w = regex.findall(r"[\p{L}\p{N}]+", "".join(c for c in text if c not in STRIPPED_MARKS).lower())
    return {" ".join(w)} if len(w) < 3 else {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}


def test_near_duplicates_against_all_pairs(spark):
    base = "the quick brown fox jumps over the lazy dog near the quiet river bank today"
    texts = {
        "1": base,
        "2": base + " again",
        "3": base.replace("lazy", "sleepy"),
        "4": base,
        "5": "completely different words about another claim entirely here",
        "6": "short",
        "7": "Short!",
        "8": "",
        "9": base.upper(),
    }
    posts = spark.createDataFrame(list(texts.items()), "tweet_id string, body string")
    got = {(r["tweet_a"], r["tweet_b"]): r["jaccard"] for r in sm.near_duplicates(posts, threshold=0.5).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(texts), 2):
        sa, sb = shingle_set(texts[a]), shingle_set(texts[b])
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.5:
            want[(a, b)] = j
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_topic_overlap_salting_gives_the_same_pairs(spark):
    import random

    rnd = random.Random(3)
    rows = [(f"t{rnd.randrange(30)}", f"u{rnd.randrange(40)}") for _ in range(400)]
    rows += [(f"t{k}", "hot") for k in range(30)]  # one account in every claim
    posts = spark.createDataFrame(rows, "topic string, user_id string")
    plain = {(r[0], r[1]): (r[2], r[3]) for r in sp.topic_user_overlap(posts, topics_per_task=10_000).collect()}
    salted = {(r[0], r[1]): (r[2], r[3]) for r in sp.topic_user_overlap(posts, topics_per_task=4).collect()}
    users = {}
    for t, u in rows:
        users.setdefault(t, set()).add(u)
    want = {}
    for a, b in itertools.combinations(sorted(users), 2):
        n = len(users[a] & users[b])
        if n:
            want[(a, b)] = (n, n / len(users[a] | users[b]))
    assert plain.keys() == salted.keys() == want.keys()
    for k in want:
        assert plain[k][0] == salted[k][0] == want[k][0]
        assert abs(salted[k][1] - want[k][1]) < 1e-12
