"""Queries over the keyed record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import decode as dec
from eventide.operators import records as rec
from eventide.session import use_utc
from eventide.sources.tables import read_table


# The decoding rules stated in SQL: a value is an event only if it is a JSON
# object; string fields take any JSON value's text; the time is strict ISO
# text, a date, or epoch seconds; metadata values keep non-strings as JSON text.
DECODED_CTE = r"""
r AS (SELECT kafka_partition, "offset", kafka_ts, TRY(decode(value)) AS v FROM topic_records),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS o FROM r),
f AS (SELECT *, json_type(o, '$.event_time') AS tt, o->>'$.event_time' AS ts, json_extract(o, '$.metadata') AS m FROM j),
decoded AS (SELECT kafka_partition, "offset", kafka_ts, v,
  CASE WHEN json_type(o,'$.event_id') <> 'NULL' THEN o->>'$.event_id' END AS event_id,
  CASE WHEN json_type(o,'$.event_type') <> 'NULL' THEN o->>'$.event_type' END AS event_type,
  CASE WHEN json_type(o,'$.user_id') <> 'NULL' THEN o->>'$.user_id' END AS user_id,
  CASE WHEN json_type(o,'$.source') <> 'NULL' THEN o->>'$.source' END AS source,
  CASE WHEN tt = 'VARCHAR' AND regexp_matches(ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$')
         THEN TRY_CAST(ts AS TIMESTAMPTZ)
       WHEN tt IN ('UBIGINT','BIGINT','DOUBLE') THEN to_timestamp(TRY_CAST(ts AS DOUBLE)) END AS event_time,
  CASE WHEN json_type(m) = 'OBJECT' THEN map_from_entries(list_transform(map_entries(TRY_CAST(m AS MAP(VARCHAR, JSON))), lambda e:
        {'key': e.key, 'value': CASE WHEN json_type(e.value) = 'VARCHAR' THEN e.value->>'$'
                                        WHEN json_type(e.value) = 'NULL' THEN NULL ELSE e.value::VARCHAR END})) END AS metadata
FROM f)
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "topic_records")


def decode_events(spark, tables_dir):
    """Every record decoded permissively into the six event fields."""
    return dec.decode(_records(spark, tables_dir))


DECODE_EVENTS_SQL = "WITH " + DECODED_CTE + """
SELECT kafka_partition, "offset", event_id, event_type, user_id, source, event_time, metadata FROM decoded
"""


def decode_malformed(spark, tables_dir):
    """Records that decode to no field at all, with their raw text."""
    return dec.malformed(_records(spark, tables_dir))


DECODE_MALFORMED_SQL = "WITH " + DECODED_CTE + """
SELECT kafka_partition, "offset", kafka_ts, v AS raw FROM decoded
WHERE event_id IS NULL AND event_type IS NULL AND user_id IS NULL AND source IS NULL
  AND event_time IS NULL AND metadata IS NULL
"""


def topic_partition_stats(spark, tables_dir):
    """Per log partition skew report: records, keys, offsets, share and hottest key."""
    return rec.partition_stats(_records(spark, tables_dir))


TOPIC_PARTITION_STATS_SQL = """
WITH k AS (SELECT kafka_partition, key, count(*) AS n FROM topic_records WHERE key IS NOT NULL GROUP BY 1, 2),
ks AS (SELECT kafka_partition, count(*) AS keys, arg_min(key, (-n, key)) AS top, max(n) AS top_key_records
       FROM k GROUP BY 1),
m AS (SELECT kafka_partition, count(*) AS records, count(*) FILTER (WHERE key IS NULL) AS null_keys,
             min("offset") AS min_offset, max("offset") AS max_offset, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
      FROM topic_records GROUP BY 1)
SELECT m.kafka_partition, records, null_keys, coalesce(keys, 0) AS keys, min_offset, max_offset, first_ts, last_ts,
       records / (SELECT count(*) FROM topic_records) AS share, decode(top) AS top_key, top_key_records
FROM m LEFT JOIN ks USING (kafka_partition)
"""


def event_lag_quantiles(spark, tables_dir):
    """Per arrival hour: approximate lag quantiles and the share of records later than the watermark."""
    return rec.lag_quantiles(_records(spark, tables_dir))


def backfill_candidates(spark, tables_dir):
    """Event dates with records that arrived after their window would have closed."""
    return rec.backfill_candidates(_records(spark, tables_dir))


BACKFILL_CANDIDATES_SQL = "WITH " + DECODED_CTE + """,
t AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 3 MINUTE < kafka_ts AS late
      FROM decoded WHERE event_time IS NOT NULL)
SELECT CAST(event_time AS DATE) AS date, count(*) FILTER (WHERE late) AS late_records, count(*) AS records,
       min(kafka_ts) FILTER (WHERE late) AS first_late_arrival, max(kafka_ts) FILTER (WHERE late) AS last_late_arrival
FROM t GROUP BY 1 HAVING count(*) FILTER (WHERE late) > 0
"""
