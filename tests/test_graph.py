"""Retweet chains, influence rank and communities against brute-force versions."""

import random

import numpy as np
import pytest

from hoaxtrail.operators import graph as gr
from hoaxtrail.plans import spread_jobs


def brute_roots(rows):
    """rows: (topic, tweet_id, type, original). Walk each retweet's chain one hop at a time."""
    nxt = {(t, i): o for t, i, ty, o in rows if ty == "retweet" and o is not None}
    out = {}
    for (t, i), o in nxt.items():
        cur, depth, seen = o, 1, {o}
        cyclic = False
        while (t, cur) in nxt:
            cur = nxt[(t, cur)]
            depth += 1
            if cur in seen:
                cyclic = True
                break
            seen.add(cur)
        out[(t, i)] = (None, None) if cyclic else (cur, depth)
    return out


def posts_df(spark, rows):
    return spark.createDataFrame(
        [(t, i, ty, o, f"u{i}") for t, i, ty, o in rows],
        "topic string, tweet_id string, type string, original_status_url string, user_id string",
    )


def test_retweet_roots_on_chains_and_cycles(spark):
    rows = [
        ("1", "a", "post", None),
        ("1", "b", "retweet", "a"),
        ("1", "c", "retweet", "b"),
        ("1", "d", "retweet", "c"),
        ("1", "e", "retweet", "zz"),  # original not collected
        ("1", "x", "retweet", "y"),  # a cycle x -> y -> x
        ("1", "y", "retweet", "x"),
        ("1", "w", "retweet", "x"),  # leads into the cycle
        ("2", "c", "retweet", "a"),  # other claim: its own chain
        ("1", "s", "retweet", "s"),  # points at itself
    ]
    # a long chain to need several pointer-jumping rounds
    rows += [("3", f"n{k}", "retweet", f"n{k + 1}") for k in range(40)]
    got = {(r["topic"], r["tweet_id"]): (r["root_id"], r["depth"]) for r in gr.retweet_roots(posts_df(spark, rows)).collect()}
    assert got == brute_roots(rows)
    assert got[("1", "d")] == ("a", 3) and got[("3", "n0")] == ("n40", 40)


def test_retweet_roots_on_the_feed(spark, sf001):
    posts = spread_jobs.claim_posts(spark, sf001)
    rows = [tuple(r) for r in posts.select("topic", "tweet_id", "type", "original_status_url").collect()]
    got = {(r["topic"], r["tweet_id"]): (r["root_id"], r["depth"]) for r in gr.retweet_roots(posts).collect()}
    assert got == brute_roots(rows)


def brute_rank(edges, d=0.85, iters=500):
    nodes = sorted({u for u, v, w in edges} | {v for u, v, w in edges})
    idx = {n: k for k, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        contrib = m @ np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(nodes, r))


def test_influence_rank_matches_power_iteration(spark):
    rnd = random.Random(7)
    edges = [(f"u{rnd.randrange(12)}", f"u{rnd.randrange(12)}", rnd.randrange(1, 4)) for _ in range(40)]
    edges = [(u, v, w) for u, v, w in edges if u != v]
    agg = {}
    for u, v, w in edges:
        agg[(u, v)] = agg.get((u, v), 0) + w
    df = spark.createDataFrame([(u, v, w) for (u, v), w in agg.items()], "src string, dst string, w long")
    got = {r["user_id"]: r["score"] for r in gr.influence_rank(df).collect()}
    want = brute_rank([(u, v, w) for (u, v), w in agg.items()])
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_communities_match_union_find(spark):
    edges = [(f"a{k}", f"a{k + 1}") for k in range(30)] + [("b1", "b2"), ("c9", "c1"), ("c1", "c5"), ("z", "b2")]
    df = spark.createDataFrame([(u, v, 1) for u, v in edges], "src string, dst string, w long")
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in gr.communities(df).collect()}
    assert got == brute_components(edges)


@pytest.mark.parametrize("length", [200, 1000])
def test_communities_of_long_paths(spark, length):
    names = [f"n{k:04d}" for k in range(length)]
    random.Random(length).shuffle(names)
    zigzag = [f"z{k // 2 if k % 2 else length - k // 2:04d}" for k in range(length)]
    edges = [e for path in (names, sorted(f"s{n}" for n in names), zigzag) for e in zip(path[:-1], path[1:], strict=True)]
    df = spark.createDataFrame([(u, v, 1) for u, v in edges], "src string, dst string, w long")
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in gr.communities(df).collect()}
    assert got == brute_components(edges)


def test_retweet_depth_profile_matches_walks(spark):
    rows = [
        ("1", "a", "post", None),
        ("1", "b", "retweet", "a"),
        ("1", "c", "retweet", "b"),
        ("1", "d", "retweet", "b"),
        ("1", "e", "retweet", "zz"),
        ("1", "x", "retweet", "y"),
        ("1", "y", "retweet", "x"),
    ]
    walks = brute_roots(rows)
    want = {}
    for (t, _), (root, depth) in walks.items():
        if depth is not None:
            n, roots = want.get((t, depth), (0, set()))
            want[(t, depth)] = (n + 1, roots | {root})
    want = {k: (n, len(r)) for k, (n, r) in want.items()}
    got = gr.retweet_depth_profile(gr.retweet_roots(posts_df(spark, rows))).collect()
    assert {(r["topic"], r["depth"]): (r["n_retweets"], r["n_roots"]) for r in got} == want
