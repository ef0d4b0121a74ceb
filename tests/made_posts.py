"""Feeds and posts made up for the tests."""

import datetime as dt
import json

FEED_SCHEMA = "msg_offset long, feed_partition int, received_at timestamp, value binary"


def feed_rows(spark, values, start=dt.datetime(2017, 5, 1)):
    """A feed with one record per value; dicts are encoded as JSON, str and bytes as given."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        elif isinstance(v, str):
            v = v.encode()
        rows.append((i, i % 2, start + dt.timedelta(minutes=i), bytearray(v)))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def post(i, **fields):
    """A minimal valid post (invented for the tests) with extra fields merged in."""
    base = {"id_str": str(i), "text": f"text {i}", "topic": 1, "user": {"id_str": f"u{i}"}}
    base.update(fields)
    return base
