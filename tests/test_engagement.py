"""Sessions, funnels, cohorts and erasure on small events made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventide.operators import engagement
from eventide.plans import lake_jobs
from eventide.sources import fs

DAY = datetime(2024, 1, 1)
COLUMNS = "user_id string, event_type string, event_time timestamp"


def at(minutes, seconds=0, day=0):
    return DAY + timedelta(days=day, minutes=minutes, seconds=seconds)


def test_sessions_end_after_more_than_the_gap(spark):
    rows = [("a", "view", at(0)), ("a", "view", at(30)), ("a", "view", at(60, 1)), ("a", "view", at(60, 1)),
            ("b", "view", at(23 * 60 + 50)), ("b", "view", at(10, day=1)), ("c", None, at(5)),
            (None, "view", at(1)), (" ", "view", at(1)), ("a", "view", None)]
    found = {r.user_id: tuple(r)[1:] for r in engagement.session_metrics(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {"a": (2, 4, 2.0, 900.0, 1800.0), "b": (1, 2, 2.0, 1200.0, 1200.0), "c": (1, 1, 1.0, 0.0, 0.0)}


def test_sessions_of_a_user_with_a_third_of_all_events(spark):
    busy = spark.range(60_000).select(F.lit("busy").alias("user_id"), F.lit("view").alias("event_type"),
                                      (F.lit(at(0)) + F.make_dt_interval(secs=(F.col("id") % 6000) + F.floor(F.col("id") / 30_000) * 9000)).alias("event_time"))
    others = spark.range(120_000).select(F.concat(F.lit("u"), F.col("id") % 40_000), F.lit("view"), F.lit(at(0)))
    rows = busy.union(others)
    found = engagement.session_metrics(rows)
    assert tuple(found.filter("user_id = 'busy'").first())[1:] == (2, 60_000, 30_000.0, 5999.0, 5999.0)
    assert found.filter("sessions = 1 and events = 3").count() == 40_000
    sorted_rows = [n for n in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Window" in n]
    assert sorted_rows and all("stretch" in n for n in sorted_rows)  # windows see stretches, never raw events


@pytest.mark.parametrize("gap", [timedelta(seconds=1), timedelta(minutes=7), timedelta(hours=5)])
def test_sessions_equal_a_walk_through_each_users_events(spark, small_dir, gap):
    events = spark.read.parquet(f"{small_dir}/bronze_events.parquet").select("user_id", "event_type", "event_time")
    times: dict[str, list] = {}
    for r in events.filter("event_time is not null and trim(user_id) <> ''").collect():
        times.setdefault(r.user_id, []).append(r.event_time)
    wanted = {user: 1 + sum(b - a > gap for a, b in zip(sorted(t), sorted(t)[1:])) for user, t in times.items()}
    assert {r.user_id: r.sessions for r in engagement.session_metrics(events, gap).collect()} == wanted


def test_page_flow_follows_views_across_stretches(spark):
    def view(user, minute, page, event_id="e", seconds=0):
        return user, "view", at(minute, seconds), event_id, {"page": page}

    rows = [view("a", 1, "home"), view("a", 1, "home"), view("a", 29, "cart"), view("a", 59, "home"), view("a", 89, "end", seconds=1),
            view("b", 5, "x", None), view("b", 5, "a", "1"), view("b", 5, "b", "1"), view(" ", 5, "x"), ("a", "click", at(2), "e", {"page": "x"})]
    events = spark.createDataFrame(rows, "user_id string, event_type string, event_time timestamp, event_id string, metadata map<string,string>")
    found = {(r.from_page, r.to_page): (r.moves, r.users, r.share) for r in engagement.page_flow(events).collect()}
    assert found == {("home", "cart"): (1, 1, 0.5), ("cart", "home"): (1, 1, 1.0), ("home", None): (1, 1, 0.5), ("end", None): (1, 1, 1.0),
                     ("x", "a"): (1, 1, 1.0), ("a", "b"): (1, 1, 1.0), ("b", None): (1, 1, 1.0)}


def test_funnel_counts_steps_in_order(spark):
    rows = [("tie", "view", at(5)), ("tie", "click", at(5)), ("tie", "purchase", at(5)),
            ("late view", "click", at(1)), ("late view", "view", at(2)), ("late view", "purchase", at(3)),
            ("second click", "click", at(1)), ("second click", "view", at(2)), ("second click", "click", at(3)),
            ("case", "View", at(1)), ("case", "click", at(2)), ("next day", "view", at(1, day=1)), ("next day", "click", at(1, day=2))]
    found = engagement.conversion_funnel(spark.createDataFrame(rows + rows, COLUMNS)).collect()
    assert {(r.day, r.step, r.event_type): (r.users, r.share) for r in found} == {
        (date(2024, 1, 1), 1, "view"): (3, 1.0), (date(2024, 1, 1), 2, "click"): (2, 2 / 3),
        (date(2024, 1, 1), 3, "purchase"): (1, 1 / 3), (date(2024, 1, 2), 1, "view"): (1, 1.0),
        (date(2024, 1, 2), 2, "click"): (0, 0.0), (date(2024, 1, 2), 3, "purchase"): (0, 0.0)}


def test_cohorts(spark):
    rows = [("a", "x", at(0)), ("a", "x", at(9)), ("a", "x", at(0, day=2)), ("b", "x", at(0)), ("c", "x", at(0, day=2))]
    found = {tuple(r) for r in engagement.retention_cohorts(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {(date(2024, 1, 1), 0, 2, 2), (date(2024, 1, 1), 2, 1, 2), (date(2024, 1, 3), 0, 1, 1)}


def test_erasure_rewrites_only_days_with_matches_and_leaves_no_file(spark, tmp_path):
    rows = [("gone", "x", at(0), date(2024, 1, 1)), ("stays", "x", at(0), date(2024, 1, 1)), ("Gone", "x", at(0), date(2024, 1, 2)),
            ("gone", "x", at(0, day=2), date(2024, 1, 3)), ("gone", "x", None, None), (None, None, None, None), (None, None, None, None)]
    own, root = fs.OwnFolders(spark), str(tmp_path / "events")
    lake_jobs.write_partitioned(spark.createDataFrame(rows, COLUMNS + ", date date"), own.new(root))
    lake_jobs.register_table(spark, "erasure_test", root)
    kept = sorted(map(repr, (tuple(r) for r in rows if r[0] != "gone")))
    untouched = {p.name for p in (tmp_path / "events/date=2024-01-02").glob("*.parquet")}
    users = spark.createDataFrame([("gone",), ("gone",), ("nobody",), (None,)], "user_id string")
    assert lake_jobs.erase_users(spark, "erasure_test", users, own.new(str(tmp_path / "after")), own) == []
    found = spark.table("erasure_test").select("user_id", "event_type", "event_time", "date").collect()
    assert sorted(map(repr, map(tuple, found))) == kept
    assert {p.name for p in (tmp_path / "events/date=2024-01-02").glob("*.parquet")} == untouched
    files = [str(p) for p in tmp_path.rglob("*.parquet") if p.is_file()]
    assert spark.read.schema(COLUMNS).parquet(*files).filter("user_id = 'gone'").count() == 0
    again = lake_jobs.erase_users(spark, "erasure_test", users, str(tmp_path / "again"), own)
    assert again == [] and not (tmp_path / "again").exists()


def test_erasure_names_folders_that_it_may_not_remove(spark, tmp_path):
    root = str(tmp_path / "events")
    lake_jobs.write_partitioned(spark.createDataFrame([("gone", "x", at(0), date(2024, 1, 1))], COLUMNS + ", date date"), root)
    lake_jobs.register_table(spark, "erasure_test", root)
    users = spark.createDataFrame([("gone",)], "user_id string")
    left = lake_jobs.erase_users(spark, "erasure_test", users, str(tmp_path / "after"), fs.OwnFolders(spark))
    assert [p.removeprefix("file:") for p in left] == [f"{root}/date=2024-01-01"]
    assert (tmp_path / "events/date=2024-01-01").exists() and spark.table("erasure_test").count() == 0
