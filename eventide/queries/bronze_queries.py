"""Queries over the landed bronze events (and the user dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import activity, changelog, engagement, quality, windows
from eventide.session import use_utc
from eventide.sources.tables import read_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "bronze_events")


def window_counts(spark, tables_dir):
    """Per one-minute window and type counts of all timed bronze rows, no watermark."""
    return windows.window_counts(_bronze(spark, tables_dir))


WINDOW_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       event_type, count(*) AS event_count,
       CAST(time_bucket(INTERVAL 1 MINUTE, event_time) AS DATE) AS date
FROM bronze_events WHERE event_time IS NOT NULL GROUP BY 1, 2, 3, 5
"""

_ACTIVE = "event_time IS NOT NULL AND user_id IS NOT NULL AND NOT regexp_matches(user_id, '^\\s*$')"


def user_activity(spark, tables_dir):
    """Per user and UTC day: events, distinct types, first and last event."""
    return activity.user_activity(_bronze(spark, tables_dir))


USER_ACTIVITY_SQL = f"""
SELECT user_id, CAST(event_time AS DATE) AS day, count(*) AS events,
       count(DISTINCT event_type) AS distinct_types, min(event_time) AS first_event, max(event_time) AS last_event
FROM bronze_events WHERE {_ACTIVE} GROUP BY 1, 2
"""


def distinct_active_users(spark, tables_dir, interval: str = "1 day"):
    """Exact distinct users and events per day (or hour)."""
    return activity.distinct_users(_bronze(spark, tables_dir), interval)


DISTINCT_ACTIVE_USERS_SQL = f"""
SELECT date_trunc('day', event_time) AS bucket_start, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM bronze_events WHERE {_ACTIVE} GROUP BY 1
"""


def distinct_active_users_approx(spark, tables_dir):
    """Approximate distinct users per day with bounded relative error."""
    return activity.distinct_users_approx(_bronze(spark, tables_dir), "1 day")


def top_users(spark, tables_dir, k: int = 20):
    """Heaviest users by events, with their share of all events."""
    return activity.top_users(_bronze(spark, tables_dir), k)


TOP_USERS_SQL = """
WITH kept AS (SELECT * FROM bronze_events WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^\\s*$')),
u AS (SELECT user_id, count(*) AS events, count(DISTINCT event_type) AS distinct_types FROM kept GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events, distinct_types,
       events / (SELECT count(*) FROM kept) AS share
FROM u QUALIFY rank <= 20
"""


def enrich_events(spark, tables_dir):
    """Every bronze event with its account's country, plan and test flag."""
    accounts = read_table(spark, tables_dir, "user_accounts")
    events = _bronze(spark, tables_dir).drop("metadata")
    return activity.enrich(events, accounts)


ENRICH_EVENTS_SQL = """
SELECT e.event_id, e.event_type, e.user_id, e.source, e.event_time, e.date, a.country, a.plan, a.is_test
FROM bronze_events e LEFT JOIN user_accounts a ON e.user_id = a.user_id
"""


def activity_by_country(spark, tables_dir):
    """Daily events and distinct users per account country, test accounts left out."""
    return activity.activity_by_country(_bronze(spark, tables_dir), read_table(spark, tables_dir, "user_accounts"))


ACTIVITY_BY_COUNTRY_SQL = """
SELECT CAST(e.event_time AS DATE) AS day, upper(trim(a.country)) AS country, count(*) AS events,
       count(DISTINCT e.user_id) AS users
FROM bronze_events e LEFT JOIN user_accounts a ON e.user_id = a.user_id
WHERE e.event_time IS NOT NULL AND e.user_id IS NOT NULL AND NOT regexp_matches(e.user_id, '^\\s*$')
  AND NOT coalesce(a.is_test, false)
GROUP BY 1, 2
"""


def bronze_quality_report(spark, tables_dir):
    """Per stored date: malformed rows, missing fields and repeated event ids."""
    return quality.bronze_quality(_bronze(spark, tables_dir))


BRONZE_QUALITY_REPORT_SQL = """
SELECT date, count(*) AS rows,
  count(*) FILTER (WHERE event_id IS NULL AND event_type IS NULL AND user_id IS NULL AND source IS NULL
                   AND event_time IS NULL AND metadata IS NULL) AS all_null,
  count(*) FILTER (WHERE event_time IS NULL) AS null_time,
  count(*) FILTER (WHERE event_type IS NULL) AS null_type,
  count(*) FILTER (WHERE user_id IS NULL) AS null_user,
  count(*) FILTER (WHERE regexp_matches(user_id, '^\\s*$')) AS empty_user,
  count(event_id) - count(DISTINCT event_id) AS repeated_ids
FROM bronze_events GROUP BY date
"""


def dedup_events(spark, tables_dir):
    """One row per event id: the earliest delivery."""
    return quality.dedup_by_event_id(_bronze(spark, tables_dir))


DEDUP_EVENTS_SQL = """
SELECT event_id, event_type, user_id, source, event_time, date FROM bronze_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time ASC NULLS LAST, event_type ASC NULLS LAST,
                           user_id ASC NULLS LAST, source ASC NULLS LAST, date ASC NULLS LAST) = 1
"""


def audit_reconcile(spark, tables_dir):
    """Silver counts against a recount of bronze, with a status per window and type."""
    silver = read_table(spark, tables_dir, "silver_counts")
    return changelog.reconcile(_bronze(spark, tables_dir), silver)


AUDIT_RECONCILE_SQL = """
WITH b AS (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, event_type, count(*) AS bronze_count
           FROM bronze_events WHERE event_time IS NOT NULL GROUP BY 1, 2),
s AS (SELECT "window"."start" AS window_start, event_type, sum(event_count) AS silver_count, count(*) AS silver_rows
      FROM silver_counts WHERE "window" IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(b.window_start, s.window_start) AS window_start,
             CASE WHEN b.window_start IS NOT NULL THEN b.event_type ELSE s.event_type END AS event_type,
             CAST(coalesce(b.bronze_count, 0) AS BIGINT) AS bronze_count,
             CAST(coalesce(s.silver_count, 0) AS BIGINT) AS silver_count,
             CAST(coalesce(s.silver_rows, 0) AS BIGINT) AS silver_rows
      FROM b FULL OUTER JOIN s ON b.window_start = s.window_start AND b.event_type IS NOT DISTINCT FROM s.event_type)
SELECT *, bronze_count - silver_count AS diff,
  CASE WHEN bronze_count = silver_count AND silver_rows <= 1 THEN 'match'
       WHEN silver_rows > 1 THEN 'duplicate'
       WHEN silver_count = 0 THEN 'missing_in_silver'
       WHEN bronze_count = 0 THEN 'missing_in_bronze' ELSE 'mismatch' END AS status
FROM j
"""


def source_mix(spark, tables_dir):
    """Daily events and distinct users per event source."""
    return activity.source_mix(_bronze(spark, tables_dir))


SOURCE_MIX_SQL = """
SELECT CAST(event_time AS DATE) AS day, source, count(*) AS events,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND NOT regexp_matches(user_id, '^\\s*$') THEN user_id END) AS users
FROM bronze_events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def session_metrics(spark, tables_dir, gap=engagement.SESSION_GAP):
    """Sessions per user, split where more than ``gap`` passes without an event."""
    return engagement.session_metrics(_bronze(spark, tables_dir), gap)


SESSION_METRICS_SQL = f"""
WITH e AS (SELECT user_id, event_time, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
           FROM bronze_events WHERE {_ACTIVE}),
n AS (SELECT *, sum(CASE WHEN event_time - before <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM e),
s AS (SELECT user_id, session, count(*) AS events, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000 AS seconds
      FROM n GROUP BY 1, 2)
SELECT user_id, count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events, avg(events) AS avg_events,
       avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM s GROUP BY 1
"""


def conversion_funnel(spark, tables_dir, steps=engagement.FUNNEL):
    """Daily funnel: how many users get how far through ``steps``, in order."""
    return engagement.conversion_funnel(_bronze(spark, tables_dir), steps)


CONVERSION_FUNNEL_SQL = f"""
WITH e AS (SELECT user_id, CAST(event_time AS DATE) AS day, event_time AS t, event_type FROM bronze_events WHERE {_ACTIVE}),
s1 AS (SELECT user_id, day, min(t) AS t FROM e WHERE event_type = 'view' GROUP BY 1, 2),
s2 AS (SELECT user_id, day, min(e.t) AS t FROM e JOIN s1 USING (user_id, day) WHERE event_type = 'click' AND e.t >= s1.t GROUP BY 1, 2),
s3 AS (SELECT user_id, day, min(e.t) AS t FROM e JOIN s2 USING (user_id, day) WHERE event_type = 'purchase' AND e.t >= s2.t GROUP BY 1, 2),
u AS (SELECT day, 1 AS step, 'view' AS event_type, count(*) AS users FROM s1 GROUP BY 1
      UNION ALL SELECT day, 2, 'click', count(s2.t) FROM s1 LEFT JOIN s2 USING (user_id, day) GROUP BY 1
      UNION ALL SELECT day, 3, 'purchase', count(s3.t) FROM s1 LEFT JOIN s3 USING (user_id, day) GROUP BY 1)
SELECT *, users / max(users) OVER (PARTITION BY day) AS share FROM u
"""


def retention_cohorts(spark, tables_dir):
    """Users by first active day, and how many are active again each number of days later."""
    return engagement.retention_cohorts(_bronze(spark, tables_dir))


RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM bronze_events WHERE {_ACTIVE}),
f AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY 1),
c AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS users, any_value(cohort_users) AS cohort_users
FROM a JOIN f USING (user_id) JOIN c USING (cohort_day) GROUP BY 1, 2
"""


def metadata_schema(spark, tables_dir):
    """What the free-form metadata holds: keys per event type, how common they are, and their value types."""
    return quality.metadata_schema(_bronze(spark, tables_dir))


METADATA_SCHEMA_SQL = """
WITH t AS (SELECT event_type, count(*) AS rows FROM bronze_events GROUP BY 1),
e AS (SELECT event_type, unnest(map_entries(metadata), recursive := true) FROM bronze_events),
k AS (SELECT event_type, "key" AS meta_key, count(*) AS events, count(DISTINCT "value") AS distinct_values,
             bool_and("value" IN ('true', 'false')) AS is_boolean,
             bool_and(regexp_full_match("value", '-?[0-9]+') AND TRY_CAST("value" AS BIGINT) IS NOT NULL) AS is_bigint,
             bool_and(regexp_full_match("value", '-?[0-9]+(\\.[0-9]+)?')) AS is_double
      FROM e GROUP BY 1, 2)
SELECT k.event_type, meta_key, events, events / rows AS share, distinct_values,
       CASE WHEN distinct_values = 0 THEN NULL WHEN is_boolean THEN 'boolean' WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double'
            ELSE 'string' END AS value_type
FROM k JOIN t ON k.event_type IS NOT DISTINCT FROM t.event_type
"""


def page_flow(spark, tables_dir, gap=engagement.SESSION_GAP):
    """How often one page leads to another within ``gap``, and where users leave."""
    return engagement.page_flow(_bronze(spark, tables_dir), gap)


PAGE_FLOW_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, event_time, event_id, metadata['page'] AS page FROM bronze_events
           WHERE {_ACTIVE} AND event_type = 'view' AND metadata['page'] IS NOT NULL),
n AS (SELECT *, lead(page) OVER w AS next_page, lead(event_time) OVER w AS next_time FROM v
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id NULLS FIRST, page)),
m AS (SELECT user_id, page AS from_page, CASE WHEN next_time - event_time <= INTERVAL 30 MINUTE THEN next_page END AS to_page FROM n)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM m GROUP BY from_page, to_page
"""
