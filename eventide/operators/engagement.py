"""How users engage over time: sessions, ways through the pages, conversion funnels and retention cohorts.

Only rows with an event time and a known user count. No operator gathers a user's raw
events in one task: they are first reduced to what the question needs of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.activity import active_rows

SESSION_GAP = timedelta(minutes=30)
FUNNEL = ("view", "click", "purchase")


def session_metrics(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Per user: sessions, events, events per session, and mean and greatest length in seconds.

    A session ends when more than ``gap`` passes without an event. Events of one stretch
    of ``gap`` on the clock always belong together, so each task first reduces them to
    their first and last time. What is left of a user grows with the time span, not with
    the number of events.
    """
    size = gap // timedelta(microseconds=1)
    at = F.unix_micros("event_time")
    stretches = (active_rows(events).groupBy("user_id", (at - F.pmod(at, F.lit(size))).alias("stretch"))
                 .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("events")))
    order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.col("first") - F.lag("last").over(order)
    sessions = (stretches.withColumn("begins", F.when(pause <= size, 0).otherwise(1))
                .withColumn("session", F.sum("begins").over(order))
                .groupBy("user_id", "session")
                .agg(((F.max("last") - F.min("first")) / 1_000_000).alias("seconds"), F.sum("events").alias("events")))
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"), F.avg("events").alias("avg_events"),
        F.avg("seconds").alias("avg_seconds"), F.max("seconds").alias("max_seconds"))


def page_flow(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """How often a view of one page leads to a view of another within ``gap``, or nowhere (a null ``to_page``).

    Equal views (user, time, id and page) count once; views of one time follow their ids,
    then their pages. A view's successor lies in its own stretch of ``gap`` on the clock or
    opens the next one. So each stretch is put in order by itself, with a copy of the view
    that opens the next, and no task sorts all views of a busy user.
    """
    size = gap // timedelta(microseconds=1)
    at = F.unix_micros("event_time")
    views = (active_rows(events).filter((F.col("event_type") == "view") & F.col("metadata")["page"].isNotNull())
             .select("user_id", at.alias("at"), "event_id", F.col("metadata")["page"].alias("page")).distinct()
             .select("user_id", (F.col("at") - F.pmod("at", F.lit(size))).alias("stretch"), F.struct("at", "event_id", "page").alias("view")))
    openings = views.groupBy("user_id", "stretch").agg(F.min("view").alias("view")).withColumn("stretch", F.col("stretch") - size)
    following = F.lead("view").over(Window.partitionBy("user_id", "stretch").orderBy("view"))
    moves = (views.withColumn("own", F.lit(True)).unionByName(openings.withColumn("own", F.lit(False)))
             .withColumn("next", following).filter("own")
             .select("user_id", F.col("view.page").alias("from_page"),
                     F.when(F.col("next.at") - F.col("view.at") <= size, F.col("next.page")).alias("to_page")))
    pairs = (moves.groupBy("from_page", "to_page", "user_id").agg(F.count(F.lit(1)).alias("moves"))
             .groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users")))
    return pairs.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def conversion_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Per UTC day and step: users who did all steps up to it in order that day, and their share of those at step 1.

    A user reaches a step at its earliest event that is no earlier than the step before
    was reached; equal times count as in order. Each step is one join with at most one row
    per user and day on its left, whose busy keys adaptive execution splits.
    """
    rows = active_rows(events).select("user_id", F.to_date("event_time").alias("day"), "event_time", "event_type")
    reached, parts = None, []
    for number, step in enumerate(steps, 1):
        times = rows.filter(F.col("event_type") == step).drop("event_type")
        if reached is not None:
            times = reached.withColumnRenamed("at", "before").join(times, ["user_id", "day"]).filter("event_time >= before")
        reached = times.groupBy("user_id", "day").agg(F.min("event_time").alias("at"))
        parts.append(reached.groupBy("day").agg(F.count(F.lit(1)).alias(f"users_{number}")))
    days = parts[0]
    for part in parts[1:]:
        days = days.join(part, "day", "left")
    users = [F.struct(F.lit(n).alias("step"), F.lit(step).alias("event_type"), F.coalesce(f"users_{n}", F.lit(0)).alias("users"))
             for n, step in enumerate(steps, 1)]
    return (days.select("day", "users_1", F.inline(F.array(*users)))
            .select("day", "step", "event_type", "users", (F.col("users") / F.col("users_1")).alias("share")))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users by first active UTC day, and how many of them are active each number of days later."""
    active = active_rows(events).select("user_id", F.to_date("event_time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (active.withColumn("cohort_day", first)
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users")))
    whole = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", whole)
