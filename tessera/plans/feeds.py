"""Market feeds: saved price and news responses flattened, merged into one daily
feed per asset, and the most repeated headlines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import top_k_frequent
from tessera.session import join_path, new_work_dir
from tessera.sources.files import read_table
from tessera.sources.payloads import parse_news_feed, parse_price_feed

FEED_COLUMNS = ["asset", "date", "content", "source", "type", "value"]
FEED_KEY = ["asset", "date", "type", "content"]
# Exact decimal form of a price, so daily means are independent of summation order.
PRICE_DECIMAL = "decimal(24,10)"


def _write_rejects(spark: SparkSession, rejects: DataFrame, target: str | None, job: str) -> None:
    target = target or join_path(new_work_dir(spark, job), "rejects")
    rejects.write.mode("append").parquet(target)


# ---------------------------------------------------------------- parsing

def parse_price_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(price points, rejects) of saved price responses."""
    points, rejects = parse_price_feed(payloads, ["payload_id", "asset"])
    return points.select("payload_id", "asset", "position", "ts", "price"), rejects


def run_parse_price_payloads(spark: SparkSession, tables: str, reject_target: str | None = None) -> DataFrame:
    """Flatten saved price responses; malformed bodies go to a reject table."""
    points, rejects = parse_price_payloads(read_table(spark, tables, "price_payloads"))
    _write_rejects(spark, rejects, reject_target, "parse_price_payloads")
    return points


_DUCK_PRICE_POINTS = """
SELECT payload_id, asset, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position, unnest(p) AS e
FROM (SELECT payload_id, asset, json_transform(json_extract(body, '$.prices'), '[["DOUBLE"]]') AS p
      FROM price_payloads WHERE body IS NOT NULL AND json_valid(body))
"""

PARSE_PRICE_PAYLOADS_SQL = f"""
SELECT payload_id, asset, position, make_timestamp(CAST(e[1] AS BIGINT) * 1000) AS ts, e[2] AS price
FROM ({_DUCK_PRICE_POINTS})
"""


def parse_news_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(news items, rejects) of saved news responses."""
    items, rejects = parse_news_feed(payloads, ["payload_id", "asset"])
    return items.select("payload_id", "asset", "position", "published_at", "date", "title"), rejects


def run_parse_news_payloads(spark: SparkSession, tables: str, reject_target: str | None = None) -> DataFrame:
    """Flatten saved news responses; malformed bodies go to a reject table."""
    items, rejects = parse_news_payloads(read_table(spark, tables, "news_payloads"))
    _write_rejects(spark, rejects, reject_target, "parse_news_payloads")
    return items


_DUCK_NEWS_ITEMS = """
SELECT payload_id, asset, CAST(generate_subscripts(r, 1) - 1 AS INTEGER) AS position, unnest(r) AS e
FROM (SELECT payload_id, asset,
             json_transform(json_extract(body, '$.results'), '[{"title": "VARCHAR", "published_at": "VARCHAR"}]') AS r
      FROM news_payloads WHERE body IS NOT NULL AND json_valid(body))
"""

PARSE_NEWS_PAYLOADS_SQL = f"""
SELECT payload_id, asset, position, e.published_at AS published_at,
       CAST(try_strptime(substr(e.published_at, 1, 10), '%Y-%m-%d') AS DATE) AS date,
       e.title AS title
FROM ({_DUCK_NEWS_ITEMS})
"""


# ---------------------------------------------------------------- merged feed

def to_envelope(df: DataFrame, date: str, content, source: str, kind: str,
                value=None) -> DataFrame:
    """Rename to the feed layout and add the two constant tags: (asset, date, content, source, type, value)."""
    content_col = F.col(content) if isinstance(content, str) else content
    value_col = F.lit(None).cast("double") if value is None else (F.col(value) if isinstance(value, str) else value)
    return df.select("asset", F.col(date).alias("date"), content_col.alias("content"),
                     F.lit(source).alias("source"), F.lit(kind).alias("type"), value_col.cast("double").alias("value"))


def price_feed_rows(sums: DataFrame, sum_col: str, n_col: str) -> DataFrame:
    """Feed rows from per-day exact price sums and counts.

    value is the mean price; content is that mean with exactly two decimals,
    rounded half away from zero on the exact decimal mean.
    """
    mean = F.col(sum_col).cast("decimal(38,10)") / F.col(n_col)
    content = F.round(mean, 2).cast("decimal(38,2)").cast("string")
    # The value is the exact sum divided by the count in double precision.
    value = F.col(sum_col).cast("double") / F.col(n_col)
    return to_envelope(sums, "date", content, "price_api", "price", value)


def daily_prices(points: DataFrame) -> DataFrame:
    """Mean price per asset and UTC day over the distinct (asset, epoch_ms, price) points."""
    distinct = (points.where(F.col("price").isNotNull())
                      .select("asset", "epoch_ms", "price").dropDuplicates())
    day = F.to_date(F.timestamp_millis("epoch_ms"))
    sums = distinct.groupBy("asset", day.alias("date")).agg(
        F.sum(F.col("price").cast(PRICE_DECIMAL)).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    return price_feed_rows(sums, "_sum", "_n")


def news_rows(items: DataFrame) -> DataFrame:
    """One feed row per news item with a title."""
    return to_envelope(items.where(F.col("title").isNotNull()), "date", "title", "news_api", "news")


def merge_feeds(points: DataFrame, items: DataFrame) -> DataFrame:
    """Daily prices and headlines in one table, each (asset, date, type, content) once."""
    merged = daily_prices(points).unionByName(news_rows(items))
    return merged.dropDuplicates(FEED_KEY).select(*FEED_COLUMNS)


def merge_market_feeds(prices: DataFrame, news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged feed, rejects of both payload tables)."""
    points, price_rejects = parse_price_feed(prices, ["asset"])
    items, news_rejects = parse_news_feed(news, ["asset"])
    rejects = (price_rejects.withColumn("source", F.lit("price_payloads"))
               .unionByName(news_rejects.withColumn("source", F.lit("news_payloads"))))
    return merge_feeds(points, items), rejects


def run_merge_market_feeds(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Merge the saved responses, write the feed as a table and the rejects beside it."""
    work = new_work_dir(spark, "merge_market_feeds")
    feed, rejects = merge_market_feeds(read_table(spark, tables, "price_payloads"),
                                       read_table(spark, tables, "news_payloads"))
    rejects.write.mode("append").parquet(join_path(work, "rejects"))
    target = target or join_path(work, "feed")
    feed.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


MERGE_MARKET_FEEDS_SQL = f"""
WITH pts AS (SELECT DISTINCT asset, CAST(e[1] AS BIGINT) AS ms, e[2] AS price
             FROM ({_DUCK_PRICE_POINTS}) WHERE e[2] IS NOT NULL),
pd AS (SELECT asset, CAST(make_timestamp(ms * 1000) AS DATE) AS date,
              SUM(CAST(price AS DECIMAL(24,10))) AS s, COUNT(*) AS n FROM pts GROUP BY ALL),
prices AS (SELECT asset, date, printf('%.2f', round(s / n, 2)) AS content, 'price_api' AS source,
                  'price' AS type, CAST(s AS DOUBLE) / n AS value FROM pd),
news AS (SELECT DISTINCT asset, CAST(try_strptime(substr(e.published_at, 1, 10), '%Y-%m-%d') AS DATE) AS date,
                e.title AS content, 'news_api' AS source, 'news' AS type, CAST(NULL AS DOUBLE) AS value
         FROM ({_DUCK_NEWS_ITEMS}) WHERE e.title IS NOT NULL)
SELECT * FROM prices UNION ALL SELECT * FROM news
"""


# ---------------------------------------------------------------- headlines

def top_headlines(news: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles occurring most often across valid news bodies."""
    items, _ = parse_news_feed(news, [])
    return top_k_frequent(items.where(F.col("title").isNotNull()), "title", k)


def run_top_headlines(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most repeated headlines of the news_payloads table of ``tables``."""
    return top_headlines(read_table(spark, tables, "news_payloads"))


TOP_HEADLINES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY occurrences DESC, title) AS INTEGER) AS rank, title, occurrences
FROM (SELECT e.title AS title, COUNT(*) AS occurrences FROM ({_DUCK_NEWS_ITEMS})
      WHERE e.title IS NOT NULL GROUP BY e.title)
ORDER BY occurrences DESC, title LIMIT 10
"""
