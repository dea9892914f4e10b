"""Feed parsing and merging against DuckDB answers, plus malformed bodies."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import feeds
from tessera.functions.dates import date_from_iso_prefix
from tessera.sources.payloads import parse_price_feed
from tests.compare import assert_same_rows

ORACLE_CASES = [
    (feeds.run_parse_price_payloads, feeds.PARSE_PRICE_PAYLOADS_SQL),
    (feeds.run_parse_news_payloads, feeds.PARSE_NEWS_PAYLOADS_SQL),
    (feeds.run_merge_market_feeds, feeds.MERGE_MARKET_FEEDS_SQL),
    (feeds.run_top_headlines, feeds.TOP_HEADLINES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_oracle(spark, tables, odd_tables, job, sql):
    for folder in (tables, odd_tables):
        assert_same_rows(job(spark, folder), folder, sql)


def test_bodies_edge_cases(spark):
    # Made-up response bodies: empty, error object, truncated, null price.
    rows = [(1, "A", '{}'), (2, "A", '{"error": "rate limited"}'), (3, "A", '{"prices": [[1,2'),
            (4, "A", None), (5, "A", '{"prices": [[1700000000123, null], [1700000000124, 2.5]]}')]
    df = spark.createDataFrame(rows, "payload_id long, asset string, body string")
    points, rejects = parse_price_feed(df, ["payload_id"])
    got = [(r["payload_id"], r["position"], r["price"]) for r in points.orderBy("position").collect()]
    assert got == [(5, 0, None), (5, 1, 2.5)]
    assert points.collect()[0]["ts"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert [r["payload_id"] for r in rejects.collect()] == [3]


def test_offset_is_ignored_for_the_date(spark):
    df = spark.createDataFrame([("2025-03-01T23:30:00-05:00",), ("nope",), (None,)], "t string")
    assert [r[0] for r in df.select(date_from_iso_prefix("t")).collect()] == [dt.date(2025, 3, 1), None, None]


def test_merge_is_idempotent(spark, tables):
    prices = spark.read.parquet(f"{tables}/price_payloads.parquet")
    news = spark.read.parquet(f"{tables}/news_payloads.parquet")
    once, _ = feeds.merge_market_feeds(prices, news)
    twice, _ = feeds.merge_market_feeds(prices.unionByName(prices), news.unionByName(news))
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    per_day = once.where("type = 'price'").groupBy("asset", "date").count().where("count > 1")
    assert per_day.count() == 0
