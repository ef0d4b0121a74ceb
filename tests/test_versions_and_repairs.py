"""Recovered originals, repaired rows and search terms over posts made up for the tests."""

import json
import math

from hoaxtrail.functions.schema import POST_COLUMNS
from hoaxtrail.operators import posts as po
from hoaxtrail.operators import spread as sp
from made_posts import feed_rows, post

TABLE = ", ".join(f"{c} string" for c in POST_COLUMNS)


def stored(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in POST_COLUMNS) for r in rows], TABLE)


def test_history_keeps_values_that_come_back(spark):
    links = [{"url": "u", "display_url": "d"}]
    turned = [dict(reversed(links[0].items()))]
    values = [post(1, retweet_count=n, entities={"urls": u}) for n, u in [(1, links), (1, turned), (2, links), (1, links)]]
    got = po.post_history(feed_rows(spark, values)).orderBy("version").collect()
    assert [(r["version"], r["retweet_count"]) for r in got] == [(1, "1"), (2, "2"), (3, "1")]
    assert [r["valid_to"] for r in got] == [got[1]["valid_from"], got[2]["valid_from"], None]


def test_search_terms_are_typical_words_that_the_query_lacks(spark):
    texts = {"1": ["red moon tonight", "Red moon, moon!", "moon and sun"], "2": ["and sun", "sun and rain", "and"]}
    rows = [{"tweet_id": f"{t}{k}", "topic": t, "body": b, "type": "post"} for t, bodies in texts.items() for k, b in enumerate(bodies)]
    rows.append({"tweet_id": "9", "topic": "1", "body": "copied copied", "type": "retweet"})
    queries = spark.createDataFrame([(1, "Red!")], "topic long, query string")
    got = {(r["topic"], r["word"]): (r["n_posts"], r["score"]) for r in sp.claim_search_terms(stored(spark, *rows), queries).collect()}
    want = {("1", "moon"): (3, 3, 3), ("1", "tonight"): (1, 3, 1), ("2", "and"): (3, 3, 4), ("2", "sun"): (2, 3, 3), ("2", "rain"): (1, 3, 1)}
    assert got.keys() == want.keys()
    assert all(abs(got[k][1] - a * math.log(a * 6 / (t * d))) < 1e-9 and got[k][0] == a for k, (a, t, d) in want.items())
