"""Only messages that are exactly one JSON object count. All messages are made up for the tests."""

import json

import pytest
from hoaxtrail.operators import posts as po
from hoaxtrail.sources import feed as fd
from made_posts import feed_rows, post

GOOD = json.dumps(post(1))
REPEATED = GOOD[:-1] + ', "text": "again", "topic": 5}'
VALUES = {
    "object": (GOOD, True),
    "white space around": (f" \n{GOOD}\t ", True),
    "repeated key": (REPEATED, True),
    "trailing text": (GOOD + " trailing", False),
    "two objects": (GOOD + GOOD, False),
    "two objects with a comma": (f"{GOOD},{GOOD}", False),
    "single quotes": (GOOD.replace('"', "'"), False),
    "one value in single quotes": (GOOD.replace('"text 1"', "'text 1'"), False),
    "byte-order mark": ("\ufeff" + GOOD, False),
    "array": (f"[{GOOD}]", False),
    "string": (json.dumps(GOOD), False),
    "empty": ("", False),
}


@pytest.fixture(scope="module")
def feed(spark):
    return feed_rows(spark, [v for v, _ in VALUES.values()]).cache()


def test_validation_takes_exactly_one_object(feed):
    got = {r["msg_offset"]: r["valid"] for r in fd.validate_posts(feed).collect()}
    assert {name: got[i] for i, name in enumerate(VALUES)} == {name: ok for name, (_, ok) in VALUES.items()}


def test_decoding_takes_exactly_one_object(feed):
    got = {r["msg_offset"]: r for r in fd.decode_posts(feed).collect()}
    assert {name: got[i]["is_object"] for i, name in enumerate(VALUES)} == {name: ok for name, (_, ok) in VALUES.items()}
    assert all((r["id_str"] == "1") == r["is_object"] for r in got.values())


def test_every_object_gets_its_topic(feed):
    tagged = {r["msg_offset"]: json.loads(r["value"]) for r in po.tag_topic(feed, 77).collect()}
    assert sorted(tagged) == [i for i, (_, ok) in enumerate(VALUES.values()) if ok]
    assert all(value["topic"] == 77 and value["id_str"] == "1" for value in tagged.values())
    assert tagged[list(VALUES).index("repeated key")]["text"] == "again"
