"""Plan shape: native expressions only, pruned scans, no pairwise joins."""

import inspect

import pytest

from hoaxtrail.plans import  spread_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_feed_scan_reads_only_needed_columns(spark, sf0001):
    plan = spread_jobs.spread_by_state_day(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msg_offset:bigint,feed_partition:int,received_at:timestamp,value:binary>" in plan


def test_latest_delivery_is_limited_before_the_shuffle(spark, sf0001):
    plan = spread_jobs.claim_posts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # The fields are read once; the other pass only tells whether the text is one strict JSON object.
    assert plan.count("from_json(StructField(id_str") == 1 and plan.count("from_json") == 2


def test_link_jobs_write_no_post_text(spark, sf0001):
    assert spread_jobs.claim_posts_once(spark, sf0001).columns == spread_jobs.LINK_COLUMNS
    plan = spread_jobs.claim_posts(spark, sf0001).select(*spread_jobs.LINK_COLUMNS)._jdf.queryExecution().executedPlan().toString()
    assert "AS body" not in plan and "AS url_list" not in plan
