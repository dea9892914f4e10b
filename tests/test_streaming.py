"""Streaming jobs: results after staged arrivals and restarts equal the batch answers."""

from __future__ import annotations

import datetime
import glob
import os
import shutil
import tempfile
from tessera.streaming import feeds as feed_stream
from tests.compare import assert_same_rows


def _stage(spark, tables: str, name: str, order: str, parts: int) -> list[str]:
    """The table split into ``parts`` files in ``order`` order (earliest first)."""
    stage = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(os.path.join(stage, "out"))
    return sorted(glob.glob(os.path.join(stage, "out", "part-*.parquet")))


def _arrive(files: list[str], source: str, start: int, stop: int) -> None:
    os.makedirs(source, exist_ok=True)
    for i in range(start, stop):
        shutil.copy(files[i], os.path.join(source, f"arrival-{i:03d}.parquet"))


def test_market_feed_stream_equals_batch(spark, tables):
    price_files = _stage(spark, tables, "price_payloads", "fetched_at", 3)
    news_files = _stage(spark, tables, "news_payloads", "fetched_at", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    psrc, nsrc = os.path.join(work, "prices"), os.path.join(work, "news")
    for i in (2, 0, 1):
        _arrive(price_files, psrc, i, i + 1)
        _arrive(news_files, nsrc, i, i + 1)
        result = feed_stream.market_feed_stream(spark, psrc, nsrc, work, compact_after=2)
    assert_same_rows(result, tables, feed_stream.MARKET_FEED_STREAM_SQL)
