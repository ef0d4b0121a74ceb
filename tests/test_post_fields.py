"""Post fields, validation and tagging on hand-made records."""

import json

import pytest
from pyspark.sql import functions as F

from hoaxtrail.operators import posts as po
from hoaxtrail.sources import feed as fd
from made_posts import feed_rows, post


def one_row(spark, record):
    rows = po.normalize_posts(feed_rows(spark, [record])).collect()
    assert len(rows) == 1
    return rows[0]


def LOC(**location):
    return {"id_str": "5", "derived": {"locations": [location]}}


@pytest.mark.parametrize(
    "fields,column,expected",
    [
        ({"user": {"id_str": "5", "derived": {"locations": []}}}, "country_code", None),
        ({"user": {"id_str": "5", "derived": {"locations": [{}, {"country_code": "US"}]}}}, "country_code", None),
        ({}, "geo_coordinates", "0 0"),
        ({"user": LOC(geo={"coordinates": [-105, 40.10]})}, "geo_coordinates", "-105 40.1"),
        ({"user": LOC(geo={"coordinates": [1, 2, 3]})}, "geo_coordinates", "0 0"),
        ({"user": LOC(geo={"coordinates": [None, 2]})}, "geo_coordinates", "0 0"),
        ({}, "hashtags", ""),
        ({"entities": {"hashtags": ["A", "b", "A"]}}, "hashtags", "A,b,A"),
        ({"entities": {"hashtags": ["{curly", {"text": "x"}]}}, "hashtags", "{curly,x"),
        ({"entities": {"hashtags": [{"text": "a"}, None, "b", {"indices": [0, 1]}]}}, "hashtags", "a,b"),
        ({"retweeted_status": {}}, "original_status_url", None),
        ({"created_at": "Wed Sep 14 23:30:00 -0700 2016"}, "posted_time", "2016-09-14"),
        ({"created_at": "Tue Feb 30 00:00:00 +0000 2016"}, "posted_time", None),
        ({"created_at": "Wed Sep 14 25:00:00 +0000 2016"}, "posted_time", None),
        ({"created_at": "2016-09-14T23:30:00.000Z"}, "posted_time", None),
        ({"retweet_count": 0}, "retweet_count", "0"),
        ({"retweet_count": "12"}, "retweet_count", "12"),
        ({}, "retweet_count", None),
        ({"retweeted_status": {}}, "type", "retweet"),
        ({"retweeted_status": None}, "type", "post"),
        ({"retweeted_status": "x"}, "type", "post"),
        ({"retweeted_status": [{"id_str": "9"}]}, "type", "post"),
        ({"retweeted_status": {"id_str": "9"}}, "original_status_url", "9"),
        ({"entities": {"urls": []}}, "url_list", "[]"),
        ({"entities": {}}, "url_list", None),
        ({"user": LOC(region="colorado")}, "location", ""),
        ({"user": LOC(region="District of Columbia")}, "location", ""),
        ({"user": LOC(country_code="GE", region="Georgia")}, "location", "GA"),
        ({"user": LOC(region="New York")}, "location", "NY"),
        ({"topic": "2"}, "topic", "2"),
        ({"topic": 2}, "topic", "2"),
        ({}, "status_url", None),
    ],
)
def test_post_table_fields(spark, fields, column, expected):
    row = one_row(spark, post(1, **fields))
    assert row[column] == expected


def test_url_list_is_json_text(spark):
    urls = [{"url": "https://lnk.example/1", "expanded_url": "https://a.example/x"}]
    row = one_row(spark, post(1, entities={"urls": urls}))
    assert json.loads(row["url_list"]) == urls


@pytest.mark.parametrize(
    "value,reason",
    [
        (b"{bad", "id_str"),
        (b"[1]", "id_str"),
        (b"null", "id_str"),
        (b"", "id_str"),
        (b'{"id_str": "1", "text"', "id_str"),
        ("﻿" + json.dumps(post(1)), "id_str"),
        (b'{"id_str": "1", "text": "\xff\xfe", "topic": 1, "user": {"id_str": "2"}}', "id_str"),
        ({"text": "t", "topic": 1, "user": {"id_str": "2"}}, "id_str"),
        ({"id_str": "1", "topic": 1, "user": {"id_str": "2"}}, "text"),
        ({"id_str": "1", "text": None, "topic": 1, "user": {"id_str": "2"}}, "text"),
        ({"id_str": "1", "text": "t", "user": {"id_str": "2"}}, "topic"),
        ({"id_str": "1", "text": "t", "topic": 1}, "user.id_str"),
        ({"id_str": "1", "text": "t", "topic": 1, "user": "someone"}, "user.id_str"),
        (post(1, retweeted_status="x"), None),
        ({"id_str": 1, "text": {"a": 1}, "topic": {"b": 2}, "user": {"id_str": 3}}, None),
    ],
)
def test_validation(spark, value, reason):
    rows = fd.validate_posts(feed_rows(spark, [value])).collect()
    assert len(rows) == 1
    assert rows[0]["reject_reason"] == reason
    assert rows[0]["valid"] == (reason is None)


def test_decode_keeps_raw_text_and_replaces_bad_bytes(spark):
    rows = fd.decode_posts(feed_rows(spark, [b"\xffabc", post(3, topic=7)])).orderBy("msg_offset").collect()
    assert rows[0]["value_text"] == "�abc" and rows[0]["is_object"] is False and rows[0]["id_str"] is None
    assert rows[1]["is_object"] is True and rows[1]["topic"] == "7" and rows[1]["user_id"] == "u3"


def test_copies_of_a_record_count_once(spark):
    feed = feed_rows(spark, [post(1)])
    doubled = feed.unionByName(feed)
    assert po.normalize_posts(doubled).count() == 1


def test_latest_delivery_wins(spark):
    first = post(1, retweet_count=1, topic=1)
    later = post(1, retweet_count=5, topic=1)
    other_topic = post(1, retweet_count=2, topic=2)
    feed = feed_rows(spark, [first, later, other_topic])
    per_topic = {r["topic"]: r["retweet_count"] for r in po.collected_posts(feed).collect()}
    assert per_topic == {"1": "5", "2": "2"}
    latest = po.latest_posts(feed).collect()
    assert [(r["topic"], r["retweet_count"]) for r in latest] == [("2", "2")]


def test_tag_topic_replaces_topic_and_keeps_fields(spark):
    values = [post(1, extra={"deep": [1, {"x": None}]}), {"id_str": "2"}, b"[1]", {"topic": "old", "k": 1.5}]
    rows = po.tag_topic(feed_rows(spark, values), 7).orderBy("msg_offset").collect()
    assert len(rows) == 3
    objs = [json.loads(r["value"]) for r in rows]
    assert objs[0] == {**post(1, extra={"deep": [1, {"x": None}]}), "topic": 7}
    assert objs[1] == {"id_str": "2", "topic": 7}
    assert objs[2] == {"topic": 7, "k": 1.5}


def test_tag_topic_of_odd_and_repeated_records(spark):
    # Made up for the test.
    values = ["{}", " { } ", '{"topic": {"a": 1}, "n": 1}', '{"n": 1.50 , "topic" : 3 }\n', '{"a": {"topic": 1}, "topic": 2}', "", "text", "{bad"]
    feed = feed_rows(spark, values)
    lost = feed.where("msg_offset = 0").select("msg_offset", "feed_partition", "received_at", F.lit(None).cast("binary").alias("value"))
    # No offset, no partition, and no value: each is a record, the last one without an object.
    odd = lost.withColumn("msg_offset", F.lit(99).cast("long"))
    unnumbered = feed.where("msg_offset = 3").withColumn("msg_offset", F.lit(None).cast("long"))
    rows = po.tag_topic(feed.unionByName(feed).unionByName(odd).unionByName(unnumbered), 7).collect()
    assert sorted((-1 if r["msg_offset"] is None else r["msg_offset"], r["value"]) for r in rows) == [
        (-1, '{"n": 1.50 ,"topic":7}'),
        (0, '{"topic":7}'),
        (1, ' { "topic":7}'),
        (2, '{"n":1,"topic":7}'),
        (3, '{"n": 1.50 ,"topic":7}'),
        (4, '{"a":{"topic":1},"topic":7}'),
    ]


def test_tag_topic_takes_the_old_topic_out_once(spark):
    plan = po.tag_topic(feed_rows(spark, [post(1)]), 7)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(po._TOPIC_FIELD) == 1
    assert plan.count("Exchange") == 1


def test_publish_messages_write_all_keys(spark, tmp_path):
    from hoaxtrail.functions.schema import POST_COLUMNS
    from hoaxtrail.sources import sinks

    table = po.normalize_posts(feed_rows(spark, [post(1)])).select(*POST_COLUMNS)
    messages = sinks.post_messages(table)
    value = json.loads(messages.first()["value"])
    assert sorted(value) == sorted(POST_COLUMNS) and value["status_url"] is None
    sinks.publish_messages(messages, "text", {"path": str(tmp_path / "out")})
    written = spark.read.text(str(tmp_path / "out")).collect()
    assert [json.loads(r["value"]) for r in written] == [value]


def test_feed_quality_shares_sum_to_one(spark):
    feed = feed_rows(spark, [post(1), b"{bad", {"id_str": "2"}])
    rows = {r["outcome"]: (r["n_records"], r["share"]) for r in po.feed_quality_report(feed).collect()}
    assert rows == {"valid": (1, 1 / 3), "id_str": (1, 1 / 3), "text": (1, 1 / 3)}


def test_normalize_is_one_projection_without_python(spark):
    plan = po.normalize_posts(feed_rows(spark, [post(1)]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1  # only the record de-duplication
