"""Served metrics over a small changelog and their corrected forms."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from eventide.operators import metrics, windows
from eventide.schemas import INDEX


def t(hh, mm):
    return datetime(2024, 1, 1, hh, mm)


# Running counts emitted over four micro-batches (made up for the tests).
UPDATES = [
    ("click", 2, 0, t(10, 0)), ("view", 1, 0, t(10, 1)),
    ("click", 3, 1, t(10, 0)), ("view", 1, 1, t(10, 3)),
    ("click", 4, 2, t(10, 0)), ("view", 2, 2, t(10, 1)), (None, 1, 2, t(10, 3)),
    ("click", 1, 3, t(10, 6)),
]


def index_rows(rows):
    out = []
    for et, n, b, ws in rows:
        out.append((et, n, ws.date(), ws, ws.replace(minute=ws.minute + 1), b))
    return out


@pytest.fixture(scope="module")
def changelog(spark):
    return spark.createDataFrame(index_rows(UPDATES), INDEX)


def test_raw_changelog_metrics(changelog):
    assert metrics.active_users(changelog).first()["active_users"] == 8
    assert metrics.event_count(changelog).first()["events"] == 8
    by_type = {r["event_type"]: r["events"] for r in metrics.events_by_type(changelog).collect()}
    assert by_type == {"click": 10, "view": 4}
    assert [tuple(r) for r in metrics.activity_windows(changelog).collect()] == [("2024-01-01T00:00:00.000Z", 15)]


def test_latest_changelog_metrics(changelog):
    latest = windows.latest_counts(changelog)
    assert latest.count() == 5
    assert metrics.active_users(latest.withColumn("batch_id", latest["last_batch_id"])).first()[0] == 5
    by_type = {r["event_type"]: r["events"] for r in metrics.events_by_type(latest).collect()}
    assert by_type == {"click": 5, "view": 3}
    assert metrics.event_count_weighted(latest).first().asDict() == {"events": 9, "windows": 5}
    hourly = metrics.activity_hourly(latest).collect()
    assert [(r["hour_start"], r["events"]) for r in hourly] == [(datetime(2024, 1, 1, 10), 9)]


def test_top_types_cut_and_order(spark):
    rows = []
    for i in range(12):
        for j in range(i + 1):
            rows.append((f"type{i:02d}", 100 - i, j, t(10, 0)))
    df = spark.createDataFrame(index_rows(rows), INDEX)
    top = metrics.top_types(df).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert top[0]["event_type"] == "type11" and top[0]["documents"] == 12
    by_events = metrics.top_types(df, size=2, order="events").collect()
    assert [r["event_type"] for r in by_events] == ["type11", "type10"]


def test_ties_break_by_type(spark):
    rows = [("b", 1, 0, t(10, 0)), ("a", 1, 0, t(10, 1)), ("c", 5, 0, t(10, 2))]
    df = spark.createDataFrame(index_rows(rows), INDEX)
    assert [r["event_type"] for r in metrics.top_types(df, size=2).collect()] == ["a", "b"]


def test_zero_count_and_cap(spark):
    rows = [("click", 0, 0, t(10, 0))] + [("view", 1, b, t(10, 1)) for b in range(30)]
    df = spark.createDataFrame(index_rows(rows), INDEX)
    assert metrics.active_users(df).first()["active_users"] == 30
    assert metrics.event_count(df).first()["events"] == 31
    assert metrics.event_count(df, cap=10).first()["events"] == 10
    assert metrics.event_count(df, cap=None).first()["events"] == 31


def test_empty_table(spark):
    empty = spark.createDataFrame([], INDEX)
    assert metrics.active_users(empty).first()["active_users"] == 0
    assert metrics.event_count(empty).first()["events"] == 0
    assert metrics.events_by_type(empty).count() == 0
    assert metrics.activity_windows(empty).count() == 0
    assert metrics.event_count_weighted(windows.latest_counts(empty)).first().asDict() == {"events": 0, "windows": 0}
    bodies = {r["endpoint"]: json.loads(r["body"]) for r in metrics.response_bodies(empty).collect()}
    assert bodies["events-by-type"] == {"results": []}
    assert bodies["activity-windows"] == {"results": []}
    assert bodies["event-count"] == {"events": 0}


def test_histogram_fills_gaps_between_days(spark):
    rows = [("click", 2, 0, datetime(2024, 1, 1, 5, 0)), ("click", 3, 0, datetime(2024, 1, 2, 7, 0))]
    hist = metrics.activity_windows(spark.createDataFrame(index_rows(rows), INDEX)).collect()
    assert len(hist) == 25
    assert hist[0]["events"] == 2 and hist[-1]["events"] == 3
    assert sum(r["events"] for r in hist) == 5


def test_response_bodies(changelog):
    bodies = {r["endpoint"]: json.loads(r["body"]) for r in metrics.response_bodies(changelog).collect()}
    assert bodies["active-users"] == {"active_users": 8, "definition": "Active windows with event_count > 0"}
    assert bodies["events-by-type"] == {"results": [{"event_type": "click", "events": 10},
                                                    {"event_type": "view", "events": 4}]}
    assert bodies["activity-windows"] == {"results": [{"window": "2024-01-01T00:00:00.000Z", "events": 15}]}
    assert bodies["event-count"] == {"events": 8}


def test_search_tokens(spark):
    rows = [("add-to-cart", 1, 0, t(10, 0)), ("add_to_cart", 1, 0, t(10, 1)), ("Cart", 1, 0, t(10, 2)),
            (None, 1, 0, t(10, 3)), ("cart", 1, 0, t(11, 0))]
    latest = windows.latest_counts(spark.createDataFrame(index_rows(rows), INDEX))
    found = {r["event_type"] for r in metrics.search(latest, " CART ").collect()}
    assert found == {"add-to-cart", "Cart", "cart"}
    assert metrics.search(latest, "   ").count() == 0
    ranged = metrics.search(latest, "cart", start="2024-01-01 10:00:00", end="2024-01-01 11:00:00")
    assert {r["event_type"] for r in ranged.collect()} == {"add-to-cart", "Cart"}


def test_trend_buckets(spark):
    rows = [("click", 2, 0, t(10, 1)), ("click", 3, 0, t(10, 7)), ("view", 1, 0, t(10, 14))]
    latest = windows.latest_counts(spark.createDataFrame(index_rows(rows), INDEX))
    five = {(r["event_type"], r["bucket_start"]): r["events"] for r in metrics.event_trends(latest, "5 minutes").collect()}
    assert five == {("click", t(10, 0)): 2, ("click", t(10, 5)): 3, ("view", t(10, 10)): 1}
    day = metrics.event_trends(latest, "1 day").collect()
    assert {r["bucket_start"] for r in day} == {datetime(2024, 1, 1)}
    with pytest.raises(ValueError):
        metrics.event_trends(latest, "7 minutes")
    assert date(2024, 1, 1) == rows[0][3].date()
