"""Approximate record-log reports against exact computations."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from eventide.operators import decode as dec
from eventide.operators import records as rec


def test_lag_quantiles_are_observed_lags_of_bounded_rank(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/topic_records.parquet")
    report = {r["hour_start"]: r for r in rec.lag_quantiles(records).collect()}
    ev = dec.decode(records, keep=["kafka_ts"]).filter(F.col("event_time").isNotNull())
    lags = defaultdict(list)
    for r in ev.select(F.date_trunc("hour", "kafka_ts").alias("h"),
                       ((F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / 1e6).alias("lag")).collect():
        lags[r["h"]].append(r["lag"])
    assert set(report) == set(lags)
    for hour, values in lags.items():
        values.sort()
        n = len(values)
        row = report[hour]
        assert row["records"] == n
        assert abs(row["late_share"] - sum(v > 120 for v in values) / n) < 1e-12
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            got = row[col]
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            assert hi > lo, "quantile is not an observed lag"
            best = min(abs(rank - q * n) for rank in range(lo + 1, hi + 1))
            assert best <= max(0.01 * n, 1)
