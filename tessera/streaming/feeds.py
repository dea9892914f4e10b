"""The merged daily price and news feed, kept current as saved responses arrive.

Both payload tables are read as file streams. Price points are de-duplicated
on (asset, epoch_ms, price) and headlines on (asset, date, title) by
streaming ``dropDuplicates`` (state in the checkpoint), so a point seen in
many overlapping responses counts once however late it arrives. Each
micro-batch appends the exact sums and counts of its new points per asset and
day, and its new headlines; earlier days are not touched. Reading the feed
adds the parts up, and every few micro-batches they are folded into one.
Malformed bodies are written to a reject table partitioned by micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tessera.plans.feeds import FEED_COLUMNS, MERGE_MARKET_FEEDS_SQL, PRICE_DECIMAL, price_feed_rows
from tessera.session import join_path, new_work_dir
from tessera.sources.payloads import parse_news_feed, parse_price_feed
from tessera.sources.tables import COMPACT_AFTER, fold_deltas, last_delta, read_summed, write_delta
from tessera.streaming.common import (CATCH_UP, file_stream, run_until_caught_up, start_with_partitions,
                                      state_partitions)

PAYLOAD_SCHEMA = StructType([
    StructField("payload_id", LongType()), StructField("asset", StringType()),
    StructField("fetched_at", TimestampType()), StructField("body", StringType())])

PRICE_SCHEMA = StructType([
    StructField("asset", StringType()), StructField("date", DateType()),
    StructField("sum", DecimalType(38, 10)), StructField("n", LongType())])
HEADLINE_SCHEMA = StructType([
    StructField("asset", StringType()), StructField("date", DateType()), StructField("content", StringType())])

CHANGE_COLUMNS = ["tag", "asset", "date", "price", "title", "payload_id", "reason", "source"]


def feed_changes(prices: DataFrame, news: DataFrame) -> DataFrame:
    """New distinct price points, new distinct headlines and rejects, as one stream."""
    points, price_rejects = parse_price_feed(prices, ["asset"])
    items, news_rejects = parse_news_feed(news, ["asset"])
    new_points = (points.where(F.col("price").isNotNull())
                        .select("asset", "epoch_ms", "price")
                        .dropDuplicates(["asset", "epoch_ms", "price"])
                        .select(F.lit("price").alias("tag"), "asset",
                                F.to_date(F.timestamp_millis("epoch_ms")).alias("date"),
                                F.col("price").cast(PRICE_DECIMAL).alias("price"),
                                F.lit(None).cast("string").alias("title")))
    new_titles = (items.where(F.col("title").isNotNull())
                       .select("asset", "date", "title")
                       .dropDuplicates(["asset", "date", "title"])
                       .select(F.lit("news").alias("tag"), "asset", "date",
                               F.lit(None).cast(PRICE_DECIMAL).alias("price"), "title"))
    no_reject = [F.lit(None).cast("long").alias("payload_id"), F.lit(None).cast("string").alias("reason"),
                 F.lit(None).cast("string").alias("source")]
    rejects = (price_rejects.withColumn("source", F.lit("price_payloads"))
               .unionByName(news_rejects.withColumn("source", F.lit("news_payloads")))
               .select(F.lit("reject").alias("tag"), F.lit(None).cast("string").alias("asset"),
                       F.lit(None).cast("date").alias("date"), F.lit(None).cast(PRICE_DECIMAL).alias("price"),
                       F.lit(None).cast("string").alias("title"), "payload_id", "reason", "source"))
    return (new_points.select("*", *no_reject)
            .unionByName(new_titles.select("*", *no_reject))
            .unionByName(rejects).select(*CHANGE_COLUMNS))


def add_prices(parts: DataFrame) -> DataFrame:
    """Partial sums and counts of prices added up per asset and day."""
    return parts.groupBy("asset", "date").agg(F.sum("sum").cast("decimal(38,10)").alias("sum"), F.sum("n").alias("n"))


def keep_headlines(parts: DataFrame) -> DataFrame:
    """Headlines as they are: the stream emits each one once."""
    return parts


def append_feed(spark: SparkSession, changes: DataFrame, batch_id: int, work: str,
                compact_after: int = COMPACT_AFTER) -> None:
    """Append this micro-batch's rejects, new headlines and price sums.

    The price sums are written last: a micro-batch shows in the feed once they
    stand, together with its headlines.
    """
    prices, headlines = join_path(work, "price_sums"), join_path(work, "headlines")
    changes = changes.cache()
    (changes.where(F.col("tag") == "reject").select("payload_id", "reason", "source")
            .write.mode("overwrite").parquet(join_path(work, "rejects", f"batch={batch_id}")))
    write_delta(changes.where(F.col("tag") == "news").select("asset", "date", F.col("title").alias("content")),
                headlines, batch_id)
    points = changes.where(F.col("tag") == "price")
    write_delta(add_prices(points.select("asset", "date", F.col("price").alias("sum"), F.lit(1).cast("long").alias("n"))),
                prices, batch_id)
    changes.unpersist()
    fold_deltas(spark, headlines, HEADLINE_SCHEMA, keep_headlines, compact_after)
    fold_deltas(spark, prices, PRICE_SCHEMA, add_prices, compact_after)


def feed_from_state(prices: DataFrame, headlines: DataFrame) -> DataFrame:
    """Feed rows: mean prices per asset and day, and every headline once."""
    news = headlines.select("asset", "date", "content", F.lit("news_api").alias("source"),
                            F.lit("news").alias("type"), F.lit(None).cast("double").alias("value"))
    return price_feed_rows(prices, "sum", "n").unionByName(news).select(*FEED_COLUMNS)


def start_market_feed_stream(spark: SparkSession, price_source: str, news_source: str, work: str,
                             price_pattern: str | None = None, news_pattern: str | None = None,
                             max_files: int | None = None, trigger: dict | None = None,
                             partitions: int | None = None, compact_after: int = COMPACT_AFTER):
    """Start (or resume from ``work``'s checkpoint) the merged feed stream."""
    prices = file_stream(spark, price_source, PAYLOAD_SCHEMA, price_pattern, max_files)
    news = file_stream(spark, news_source, PAYLOAD_SCHEMA, news_pattern, max_files)
    writer = (feed_changes(prices, news).writeStream
            .foreachBatch(lambda df, batch_id: append_feed(df.sparkSession, df, batch_id, work, compact_after))
            .option("checkpointLocation", join_path(work, "checkpoint"))
            .trigger(**(trigger or CATCH_UP)))
    return start_with_partitions(spark, partitions, writer.start)


def read_feed(spark: SparkSession, work: str) -> DataFrame:
    """The merged feed after the latest completed micro-batch."""
    prices, headlines = join_path(work, "price_sums"), join_path(work, "headlines")
    last = last_delta(spark, prices)
    if last is None:
        last = -1
    return feed_from_state(read_summed(spark, prices, PRICE_SCHEMA, add_prices, last),
                           read_summed(spark, headlines, HEADLINE_SCHEMA, keep_headlines, last))


def market_feed_stream(spark: SparkSession, price_source: str, news_source: str, work: str,
                       price_pattern: str | None = None, news_pattern: str | None = None,
                       max_files: int | None = None, partitions: int | None = None,
                       compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Add every response that has arrived to the feed; returns the current feed."""
    run_until_caught_up(start_market_feed_stream(spark, price_source, news_source, work, price_pattern, news_pattern,
                                                 max_files, partitions=partitions, compact_after=compact_after))
    return read_feed(spark, work)


def run_market_feed_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The merged feed stream over the payload files of ``tables``, from a fresh checkpoint."""
    return market_feed_stream(spark, tables, tables, new_work_dir(spark, "market_feed_stream"),
                              price_pattern="price_payloads.parquet", news_pattern="news_payloads.parquet",
                              partitions=state_partitions(spark))


# The stream's result equals the batch merge over the same responses.
MARKET_FEED_STREAM_SQL = MERGE_MARKET_FEEDS_SQL
