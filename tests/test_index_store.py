"""The batch-keyed changelog, the keyed current-count table, bulk NDJSON and delivery."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from eventide.plans import  keyed_table
from eventide.queries import index_store_queries


@pytest.fixture(scope="module")
def changelog(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/index_changelog.parquet")


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@dataclass(frozen=True)
class FailingSender:
    """Reports one item error for every request."""

    def send(self, body):
        return 200, 1


@dataclass(frozen=True)
class CountingSender:
    """Leaves one file per request in a folder."""

    folder: str

    def send(self, body):
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(body)
        return 200, 0


def test_upsert_keeps_rows_without_a_day(spark, tmp_path):
    target = str(tmp_path / "keyed")
    day = F.to_date("k")
    for version, keys in enumerate([[None, "2024-01-01"], [None], ["2024-01-02"]]):
        rows = spark.createDataFrame([(k, version) for k in keys], "k string, v int")
        out = keyed_table.upsert(spark, rows, target, ["k"], ["v"], day)
    assert {tuple(r) for r in out.collect()} == {(None, 1), ("2024-01-01", 0), ("2024-01-02", 2)}


def test_roundtrip_query(spark, odd_dir, changelog):
    assert _same_multiset(index_store_queries.index_roundtrip(spark, odd_dir), changelog)
