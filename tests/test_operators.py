"""Smaller operators: strict scans, paging, conforming, buckets, windows, name checks."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from malltide.functions.periods import reporting_period, restatement_window
from malltide.sinks.tablestore import TableStore, conform
from malltide.sources.fetch import FetchSettings, paged_fetch

FILE_SCHEMA = "file_key string, size_bytes bigint, last_modified timestamp, etag string, content binary"


def _files(spark, items):
    return spark.createDataFrame(
        [(k, len(c), datetime(2025, 6, 1), "e", bytearray(c)) for k, c in items], FILE_SCHEMA)


def test_periods_match_documented_examples():
    p = reporting_period(date(2025, 3, 10))
    assert (p.month, p.start, p.end) == ("202501", date(2024, 2, 1), date(2025, 1, 31))
    p = reporting_period(date(2025, 3, 11))
    assert (p.month, p.start, p.end) == ("202502", date(2024, 3, 1), date(2025, 2, 28))
    assert restatement_window(date(2025, 11, 18), 3) == (
        datetime(2025, 11, 14, 0, 0, 0), datetime(2025, 11, 17, 23, 59, 59))


def test_paged_fetch_follows_offsets_and_keeps_pages_before_errors(spark):
    # A made-up paged service: key "a" has 3 pages of 2 items, "b" fails on its second page.
    def fetch_page(key, offset):
        if key == "b" and offset > 0:
            return 500, None
        last = offset >= 4
        return 200, json.dumps({"items": [1, 2], "has_more": not last and key == "a"})

    def has_more(body):
        doc = json.loads(body)
        return doc["has_more"], len(doc["items"])

    keys = spark.createDataFrame([("a",), ("b",)], "k string")
    rows = sorted((r.request_key, r.page_offset, r.http_status, r.complete)
                  for r in paged_fetch(keys, "k", fetch_page, 2, has_more,
                                       FetchSettings(tasks=2)).collect())
    assert rows == [("a", 0, 200, False), ("a", 2, 200, False), ("a", 4, 200, True),
                    ("b", 0, 200, True)]


def test_conform_orders_casts_and_fills_defaults(spark):
    df = spark.createDataFrame([("x", "5", "extra")], "a string, n string, junk string")
    out = conform(df, "n int, a string, status string, at timestamp_ntz",
                  {"status": "N", "at": F.lit(datetime(2025, 1, 1)).cast("timestamp_ntz")})
    assert out.columns == ["n", "a", "status", "at"]
    assert tuple(out.collect()[0]) == (5, "x", "N", datetime(2025, 1, 1))


def test_tablestore_replaces_and_appends_idempotently(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    store.replace("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    for _ in range(2):
        store.append_batch("log", spark.createDataFrame([(1,), (2,)], "x int"), "b1")
    assert store.read_appended("log").count() == 2


def test_configure_for_scale_sizes_partitions(spark):
    from malltide.session import configure_for_scale

    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                            "spark.sql.files.maxPartitionBytes")}
    try:
        s = configure_for_scale(spark, 100 * 1024 ** 4)
        assert int(s["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
        s = configure_for_scale(spark, 1024 ** 3)
        assert int(s["spark.sql.shuffle.partitions"]) == 200
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_full_refresh_keeps_table_on_empty_input_and_counts_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.replace_unless_empty("f", spark.createDataFrame([(1,), (2,)], "x int")) == 2
    assert store.replace_unless_empty("f", spark.createDataFrame([], "x int")) == 0
    assert sorted(r.x for r in store.read("f").collect()) == [1, 2]
    assert store.append_batch("a", spark.createDataFrame([(1,), (2,), (3,)], "x int"), "b") == 3
