"""Metrics and checks over the index changelog and the silver table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import changelog, lake, metrics, windows
from eventide.session import use_utc
from eventide.sources.tables import read_table


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "index_changelog")


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.latest_counts(_index(spark, tables_dir))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "silver_counts")


def metric_active_users(spark, tables_dir):
    """Served 'active users': documents with a positive count and a window start."""
    return metrics.active_users(_index(spark, tables_dir))


METRIC_ACTIVE_USERS_SQL = """
SELECT count(*) FILTER (WHERE event_count > 0 AND window_start IS NOT NULL) AS active_users,
       'Active windows with event_count > 0' AS definition
FROM index_changelog
"""


def metric_events_by_type(spark, tables_dir):
    """Summed counts and documents per non-null type over raw documents."""
    return metrics.events_by_type(_index(spark, tables_dir))


METRIC_EVENTS_BY_TYPE_SQL = """
SELECT event_type, CAST(sum(event_count) AS BIGINT) AS events, count(*) AS documents
FROM index_changelog WHERE event_type IS NOT NULL GROUP BY event_type
"""


def metric_top_types(spark, tables_dir, size: int = 10, order: str = "documents"):
    """Served top types: ten buckets by document count, ties by type."""
    return metrics.top_types(_index(spark, tables_dir), size=size, order=order)


METRIC_TOP_TYPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY documents DESC, event_type) AS INTEGER) AS rank,
       event_type, events, documents
FROM (SELECT event_type, CAST(sum(event_count) AS BIGINT) AS events, count(*) AS documents
      FROM index_changelog WHERE event_type IS NOT NULL GROUP BY event_type)
QUALIFY rank <= 10
"""


def metric_activity_windows(spark, tables_dir):
    """Served hourly histogram on the document date, gaps filled with zeros."""
    return metrics.activity_windows(_index(spark, tables_dir))


METRIC_ACTIVITY_WINDOWS_SQL = """
WITH s AS (SELECT CAST(date AS TIMESTAMP) AS b, sum(event_count) AS events
           FROM index_changelog WHERE date IS NOT NULL GROUP BY 1),
h AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 1 HOUR)) AS b FROM s HAVING count(*) > 0)
SELECT strftime(h.b, '%Y-%m-%dT%H:%M:%S.000Z') AS window, CAST(coalesce(s.events, 0) AS BIGINT) AS events
FROM h LEFT JOIN s USING (b)
"""


def metric_activity_hourly(spark, tables_dir):
    """True hourly activity over the latest count per window and type."""
    return metrics.activity_hourly(_latest(spark, tables_dir))


_LATEST_CTE = """
latest AS (SELECT window_start, event_type, max(event_count) AS event_count, max(batch_id) AS last_batch_id
           FROM index_changelog GROUP BY window_start, event_type)
"""

METRIC_ACTIVITY_HOURLY_SQL = "WITH " + _LATEST_CTE + """,
s AS (SELECT date_trunc('hour', window_start) AS hour_start, sum(event_count) AS events
      FROM latest WHERE window_start IS NOT NULL GROUP BY 1),
h AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
      FROM s HAVING count(*) > 0)
SELECT h.hour_start, CAST(coalesce(s.events, 0) AS BIGINT) AS events FROM h LEFT JOIN s USING (hour_start)
"""


def metric_event_count(spark, tables_dir, cap: int | None = metrics.DEFAULT_COUNT_CAP):
    """Served 'event count': documents, capped at ten thousand."""
    return metrics.event_count(_index(spark, tables_dir), cap=cap)


METRIC_EVENT_COUNT_SQL = "SELECT least(count(*), 10000) AS events FROM index_changelog"


def metric_event_count_weighted(spark, tables_dir):
    """Real event total: sum of the latest count per window and type, uncapped."""
    return metrics.event_count_weighted(_latest(spark, tables_dir))


METRIC_EVENT_COUNT_WEIGHTED_SQL = "WITH " + _LATEST_CTE + """
SELECT CAST(coalesce(sum(event_count), 0) AS BIGINT) AS events, count(*) AS windows FROM latest
"""


def metric_events_by_type_latest(spark, tables_dir):
    """Events per type counted once per window, ranked over all types."""
    return metrics.events_by_type_latest(_latest(spark, tables_dir))


METRIC_EVENTS_BY_TYPE_LATEST_SQL = "WITH " + _LATEST_CTE + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, event_type) AS INTEGER) AS rank, event_type, events, windows
FROM (SELECT event_type, CAST(sum(event_count) AS BIGINT) AS events, count(*) AS windows
      FROM latest WHERE event_type IS NOT NULL GROUP BY event_type)
"""


def metric_responses(spark, tables_dir):
    """The four served metrics as JSON bodies, one row per endpoint."""
    return metrics.response_bodies(_index(spark, tables_dir))


METRIC_RESPONSES_SQL = """
WITH au AS (SELECT count(*) FILTER (WHERE event_count > 0 AND window_start IS NOT NULL) AS active_users,
                   'Active windows with event_count > 0' AS definition FROM index_changelog),
bt AS (SELECT event_type, CAST(sum(event_count) AS BIGINT) AS events, count(*) AS documents
       FROM index_changelog WHERE event_type IS NOT NULL GROUP BY event_type),
top AS (SELECT event_type, events, row_number() OVER (ORDER BY documents DESC, event_type) AS rank FROM bt
        QUALIFY rank <= 10),
s AS (SELECT CAST(date AS TIMESTAMP) AS b, sum(event_count) AS events
      FROM index_changelog WHERE date IS NOT NULL GROUP BY 1),
h AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 1 HOUR)) AS b FROM s HAVING count(*) > 0),
hist AS (SELECT strftime(h.b, '%Y-%m-%dT%H:%M:%S.000Z') AS w, CAST(coalesce(s.events, 0) AS BIGINT) AS events
         FROM h LEFT JOIN s USING (b))
SELECT 'active-users' AS endpoint, to_json({'active_users': active_users, 'definition': definition})::VARCHAR AS body FROM au
UNION ALL
SELECT 'events-by-type', to_json({'results': coalesce((SELECT list({'event_type': event_type, 'events': events} ORDER BY rank)
                                                       FROM top), [])})::VARCHAR
UNION ALL
SELECT 'activity-windows', to_json({'results': coalesce((SELECT list({'window': w, 'events': events} ORDER BY w)
                                                         FROM hist), [])})::VARCHAR
UNION ALL
SELECT 'event-count', to_json({'events': least((SELECT count(*) FROM index_changelog), 10000)})::VARCHAR
"""


def event_trends(spark, tables_dir, interval: str = "1 hour"):
    """Latest counts per type and epoch-aligned bucket, for trend charts."""
    return metrics.event_trends(_latest(spark, tables_dir), interval)


EVENT_TRENDS_SQL = "WITH " + _LATEST_CTE + """
SELECT event_type, date_trunc('hour', window_start) AS bucket_start,
       CAST(sum(event_count) AS BIGINT) AS events, count(*) AS windows
FROM latest WHERE window_start IS NOT NULL GROUP BY ALL
"""

SEARCH_TERM = "view"


def search_metrics(spark, tables_dir, term: str | None = SEARCH_TERM, start=None, end=None):
    """Per-minute metrics whose type contains the search term as a token."""
    latest = windows.latest_counts(metrics.on_dates(_index(spark, tables_dir), start, end))
    return metrics.search(latest, term, start, end)


SEARCH_METRICS_SQL = r"""
SELECT window_start, any_value(window_end) AS window_end, event_type, max(event_count) AS event_count
FROM index_changelog
WHERE list_contains(regexp_split_to_array(lower(event_type), '[^\p{L}\p{Nd}_]+'), 'view')
GROUP BY window_start, event_type
"""


def index_latest(spark, tables_dir):
    """One current count per window and type from the changelog."""
    return windows.latest_counts(_index(spark, tables_dir))


INDEX_LATEST_SQL = """
SELECT event_type, max(event_count) AS event_count,
       arg_max(date, (event_count, batch_id)) AS date, window_start,
       arg_max(window_end, (event_count, batch_id)) AS window_end, max(batch_id) AS last_batch_id
FROM index_changelog GROUP BY window_start, event_type
"""


def late_window_updates(spark, tables_dir):
    """Per day: windows, windows updated in several batches, and late-updated windows."""
    return changelog.late_window_updates(_index(spark, tables_dir))


LATE_WINDOW_UPDATES_SQL = """
WITH k AS (SELECT window_start, event_type, max(batch_id) - min(batch_id) AS span
           FROM index_changelog GROUP BY ALL)
SELECT CAST(window_start AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE span > 0) AS updated_windows,
       count(*) FILTER (WHERE span > 10) AS late_windows, max(span) AS max_span
FROM k GROUP BY 1
"""


def index_changelog_regressions(spark, tables_dir):
    """Documents whose count fell below an earlier batch of the same window and type."""
    return changelog.regressions(_index(spark, tables_dir))


INDEX_CHANGELOG_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT window_start, event_type, batch_id, event_count FROM index_changelog)
SELECT a.window_start, a.event_type, a.batch_id, a.event_count,
       (SELECT max(b.event_count) FROM d b WHERE b.window_start = a.window_start
          AND b.event_type IS NOT DISTINCT FROM a.event_type AND b.batch_id < a.batch_id) AS prev_max
FROM d a
WHERE a.event_count < (SELECT max(b.event_count) FROM d b WHERE b.window_start = a.window_start
          AND b.event_type IS NOT DISTINCT FROM a.event_type AND b.batch_id < a.batch_id)
"""


def silver_index_compare(spark, tables_dir):
    """Silver against the latest index count per window and type."""
    return changelog.silver_index_compare(_silver(spark, tables_dir), _index(spark, tables_dir))


SILVER_INDEX_COMPARE_SQL = "WITH " + _LATEST_CTE + """,
s AS (SELECT "window"."start" AS window_start, event_type, max(event_count) AS silver_count
      FROM silver_counts WHERE "window" IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.window_start, l.window_start) AS window_start,
       CASE WHEN s.window_start IS NOT NULL THEN s.event_type ELSE l.event_type END AS event_type,
       s.silver_count, l.event_count AS index_count,
       coalesce(s.silver_count = l.event_count, false) AS agree
FROM s FULL OUTER JOIN latest l
  ON s.window_start = l.window_start AND s.event_type IS NOT DISTINCT FROM l.event_type
"""


def index_documents(spark, tables_dir):
    """Silver rows flattened into index documents."""
    return windows.flatten_window(_silver(spark, tables_dir))


INDEX_DOCUMENTS_SQL = """
SELECT event_type, event_count, date, "window"."start" AS window_start, "window"."end" AS window_end
FROM silver_counts
"""


def silver_hourly_rollup(spark, tables_dir):
    """Final per-minute counts rolled up per hour and type."""
    return lake.hourly_rollup(_silver(spark, tables_dir))


SILVER_HOURLY_ROLLUP_SQL = """
SELECT date_trunc('hour', "window"."start") AS hour_start, event_type,
       CAST(sum(event_count) AS BIGINT) AS events, count(DISTINCT "window"."start") AS windows,
       CAST(date_trunc('hour', "window"."start") AS DATE) AS date
FROM silver_counts WHERE "window" IS NOT NULL GROUP BY 1, 2
"""


def lake_freshness_event_time(spark, tables_dir, now=None, limit_minutes: float = lake.DEFAULT_LIMIT_MINUTES):
    """Event-time freshness of silver; ``now`` defaults to the moment the check runs."""
    now = now or datetime.now(timezone.utc)
    return lake.event_time_freshness(_silver(spark, tables_dir), now, limit_minutes)
