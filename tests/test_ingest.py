"""Validation, normalisation, ids and encoding of request bodies.

All bodies below are made up for the tests.
"""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest

from eventide.operators import decode as dec
from eventide.operators import ingest

BASE = {"event_id": "e1", "user_id": "u1", "event_type": "click", "source": "web",
        "event_time": "2024-01-01T10:00:10Z", "metadata": {"page": "/home"}}
INSTANT = datetime(2024, 1, 1, 10, 0, 10)
MISSING = object()


def body(**changes):
    b = dict(BASE)
    for k, v in changes.items():
        if v is MISSING:
            b.pop(k, None)
        else:
            b[k] = v
    return json.dumps(b)


CASES = [
    ("as is", body(), True, None),
    ("id missing", body(event_id=MISSING), True, None),
    ("id null", body(event_id=None), True, None),
    ("id empty", body(event_id=""), True, None),
    ("id blank kept", body(event_id=" "), True, None),
    ("metadata missing", body(metadata=MISSING), True, None),
    ("unknown field", json.dumps({**BASE, "extra": [1, 2]}), True, None),
    ("empty user", body(user_id=""), True, None),
    ("other type", body(event_type="other"), True, None),
    ("offset", body(event_time="2024-01-01T12:00:10+02:00"), True, None),
    ("space", body(event_time="2024-01-01 10:00:10"), True, None),
    ("epoch seconds", body(event_time=1704103210), True, None),
    ("epoch text", body(event_time="1704103210"), True, None),
    ("epoch millis", body(event_time=1704103210000), True, None),
    ("date only", body(event_time="2024-01-01"), True, None),
    ("user missing", body(user_id=MISSING), False, "user_id"),
    ("type null", body(event_type=None), False, "event_type"),
    ("source missing", body(source=MISSING), False, "source"),
    ("time missing", body(event_time=MISSING), False, "event_time"),
    ("user number", body(user_id=7), False, "user_id"),
    ("id number", body(event_id=7), False, "event_id"),
    ("time junk", body(event_time="nope"), False, "event_time"),
    ("time of day", body(event_time="10:00:00"), False, "event_time"),
    ("time float", body(event_time=1704103210.5), False, "event_time"),
    ("metadata null", body(metadata=None), False, "metadata"),
    ("metadata number value", body(metadata={"k": 69}), False, "metadata"),
    ("metadata text", body(metadata="x"), False, "metadata"),
    ("array", "[1]", False, "body"),
    ("scalar", '"text"', False, "body"),
    ("truncated", body()[:-5], False, "body"),
    ("trailing junk", body() + " x", False, "body"),
    ("text that completes a wrapping object", body() + ',"x":1', False, "body"),
    ("text that names its wrapper's parts", '{"a":1},"value":' + body(), False, "body"),
    ("two objects", body() + "," + body(), False, "body"),
    ("text that ends a wrapping array", body() + "],[" + body(), False, "body"),
    ("nothing before a comma", "," + body(), False, "body"),
    ("object with a trailing comma", body()[:-1] + ",}", False, "body"),
    ("metadata with a repeated key", body(metadata=MISSING)[:-1] + ',"metadata":{"k":"1","k":"2"}}', True, None),
    ("empty", "", False, "body"),
    ("null body", None, False, "body"),
    ("first failure wins", body(user_id=7, event_time="nope"), False, "user_id"),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [(i, datetime(2024, 1, 1, 12), b) for i, (_, b, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")
    return {r["request_id"]: r for r in ingest.validate(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_validation(checked, i):
    _, _, accepted, field = CASES[i]
    row = checked[i]
    assert row["accepted"] is accepted
    assert row["reject_field"] == field
    assert (row["reason"] is None) == accepted
    if accepted:
        name = CASES[i][0]
        expected = datetime(2024, 1, 1) if name == "date only" else INSTANT
        assert row["event_time"] == expected


def test_normalised_fields(checked):
    by_name = {c[0]: checked[i] for i, c in enumerate(CASES)}
    assert by_name["id missing"]["event_id"] is None
    assert by_name["id empty"]["event_id"] is None
    assert by_name["id blank kept"]["event_id"] == " "
    assert by_name["metadata missing"]["metadata"] == {}
    assert by_name["as is"]["metadata"] == {"page": "/home"}
    assert by_name["empty user"]["user_id"] == ""


def test_assign_ids_and_encode_roundtrip(spark):
    rows = [(1, datetime(2024, 1, 1), body()), (2, datetime(2024, 1, 1), body(event_id=MISSING)),
            (3, datetime(2024, 1, 1), body(event_id="", metadata=MISSING)),
            (4, datetime(2024, 1, 1), body(user_id="ü-ñ", event_time="2024-01-01T10:00:10.123456Z"))]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")
    events = ingest.assign_ids(ingest.normalize(ingest.validate(df)))
    got = {r["request_id"]: r for r in events.collect()}
    uuid4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert got[1]["event_id"] == "e1" and got[1]["generated"] is False
    assert uuid4.match(got[2]["event_id"]) and got[2]["generated"] is True
    assert got[2]["event_id"] != got[3]["event_id"]
    encoded = ingest.encode(events, keep=["request_id"])
    decoded = dec.decode(encoded, keep=["request_id", "key"])
    for r in decoded.collect():
        assert r["key"] == r["user_id"].encode("utf-8")
        assert r["event_time"] == got[r["request_id"]]["event_time"] or r["event_id"] is not None


def test_reject_summary_sums_to_input(spark, mid_dir):
    payloads = spark.read.parquet(f"{mid_dir}/event_payloads.parquet")
    summary = ingest.reject_summary(ingest.validate(payloads))
    total = summary.groupBy().sum("requests").first()[0]
    assert total == payloads.count()
    fields = {r[0] for r in summary.select("field").distinct().collect()}
    assert fields <= {"accepted", *ingest.CHECK_ORDER}


def test_only_whole_json_objects_are_accepted(spark):
    """Bodies made up for the test: what must not pass as JSON, and times that must be read."""
    good = '{"user_id":"u","event_type":"t","source":"s","event_time":%s}'
    time = '"2024-01-01T10:00:00Z"'
    bodies = {
        "plain": good % time, "minutes": good % '"2024-01-01T10:00"', "short offset": good % '"2024-01-01T12:00:00+02"',
        "single quotes": (good % time).replace('"', "'"), "two objects": good % time + good % time,
        "trailing text": good % time + " x}", "not a number": (good % time)[:-1] + ',"n":NaN}',
        "least number": good % "-9223372036854775808", "cut": (good % time)[:-1], "array": "[1]", "none": None,
    }
    df = spark.createDataFrame(list(bodies.items()), "name string, body string")
    accepted = {r["name"] for r in ingest.validate(df).collect() if r["accepted"]}
    assert accepted == {"plain", "minutes", "short offset"}


def test_filters_do_not_parse_again(spark):
    df = spark.createDataFrame([("{}",)], "body string")
    plan = ingest.normalize(ingest.validate(df), keep=["body"])._jdf.queryExecution().optimizedPlan().toString()
    assert not any("from_json" in line for line in plan.splitlines() if "Filter" in line)


def test_repeated_metadata_keys_keep_their_last_value(checked):
    row = checked[[c[0] for c in CASES].index("metadata with a repeated key")]
    assert row["metadata"] == {"k": "2"}


def test_events_too_far_ahead_are_rejected(spark):
    received = datetime(2024, 1, 1, 10, 0, 10)
    rows = [(1, received, body(event_time="2024-01-02T10:00:10Z")), (2, received, body(event_time="2024-01-02T10:00:11Z")),
            (3, received, body(event_time="1970-01-01"))]
    payloads = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string")
    found = {r.request_id: r.reason for r in ingest.validate(payloads, max_ahead="1 day").collect()}
    assert found == {1: None, 2: "event_time: too far ahead", 3: None}
    assert ingest.validate(payloads).filter("accepted").count() == 3
