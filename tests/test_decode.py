"""Permissive decoding of record values. The values are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from eventide.operators import decode as dec

VALUES = [
    '{"event_id":"a","event_time":"2024-01-01T23:30:00-02:00","x":1}',
    '{"event_id":"b","event_time":"2024-01-01T10:00:00.123456"}',
    '{"event_id":"c","event_type":"t","event_time":"nope"}',
    '{"user_id":7,"metadata":{"k":69,"n":{"a":1}}}',
    '{"event_time":1704067200}',
    '{"event_id":"m","metadata":"x"}',
    '{bad',
    '[1]',
    '',
    None,
    '{"event_time":"10:00:00","event_type":" View"}',
    '{"event_time":"2024-03-04 09:31:53","source":true}',
    '{"event_time":"2024-03-04"}',
    '{}',
    '{"event_id":"a"},"x":1',
    '{"a":1},"value":{"event_id":"a"}',
    '{"event_id":"a","metadata":{"k":"1","k":"2"}}',
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, i, None if v is None else v.encode("utf-8"), datetime(2024, 1, 1)) for i, v in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "kafka_partition int, offset bigint, value binary, kafka_ts timestamp")
    return df, {r["offset"]: r for r in dec.decode(df).collect()}


def test_fields(decoded):
    _, d = decoded
    assert d[0]["event_time"] == datetime(2024, 1, 2, 1, 30) and d[0]["event_id"] == "a"
    assert d[1]["event_time"] == datetime(2024, 1, 1, 10, 0, 0, 123456) and d[1]["metadata"] is None
    assert d[2]["event_time"] is None and d[2]["event_type"] == "t"
    assert d[3]["user_id"] == "7" and d[3]["metadata"] == {"k": "69", "n": '{"a":1}'}
    assert d[4]["event_time"] == datetime(2024, 1, 1)
    assert d[5]["event_id"] == "m" and d[5]["metadata"] is None
    assert d[16]["metadata"] == {"k": "2"}
    assert d[10]["event_time"] is None and d[10]["event_type"] == " View"
    assert d[11]["event_time"] == datetime(2024, 3, 4, 9, 31, 53) and d[11]["source"] == "true"
    assert d[12]["event_time"] == datetime(2024, 3, 4)


def test_undecodable_rows_are_all_null(decoded):
    _, d = decoded
    for i in (6, 7, 8, 9, 13, 14, 15):
        assert all(d[i][f] is None for f in ("event_id", "event_type", "user_id", "source", "event_time", "metadata"))


def test_malformed_plus_decodable_is_everything(spark, decoded):
    df, d = decoded
    bad = {r["offset"]: r for r in dec.malformed(df).collect()}
    assert set(bad) == {6, 7, 8, 9, 13, 14, 15}
    assert bad[6]["raw"] == "{bad" and bad[9]["raw"] is None
    assert dec.with_event_date(dec.decode(df)).filter("offset = 0").first()["date"] == date(2024, 1, 2)


def test_record_table_decodes_one_row_per_record(spark, odd_dir):
    records = spark.read.parquet(f"{odd_dir}/topic_records.parquet")
    out = dec.decode(records)
    assert out.count() == records.count()
    assert out.select("kafka_partition", "offset").distinct().count() == records.select(
        "kafka_partition", "offset").distinct().count()
