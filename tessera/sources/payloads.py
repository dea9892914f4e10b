"""Saved JSON API responses: flatten price series and news items, quarantine bad bodies.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``): a body
that is not valid JSON parses to NULL and is sent to the reject output, while
a valid body without the expected key simply yields no rows. Fields are read
with typed ``try_variant_get`` paths, so no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import date_from_iso_prefix

PRICE_POINTS = "array<array<double>>"
NEWS_ITEMS = "array<struct<title:string,published_at:string>>"
MALFORMED = "malformed JSON"


def _parsed(payloads: DataFrame, body: str) -> DataFrame:
    """``payloads`` with ``_v``, the parsed body.

    The parser stops after the first value, so text behind it shows only
    inside brackets: a body is valid if it can stand as the one element of an
    array and as the value of a field.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    inside = [F.try_parse_json(F.concat(F.lit(a), F.col(body), F.lit(b))).isNotNull() for a, b in ("[]", ('{"b":', "}"))]
    return payloads.withColumn("_v", F.when(inside[0] & inside[1], F.try_parse_json(F.col(body))))


def _bad(df: DataFrame, body: str) -> Column:
    return F.col(body).isNotNull() & F.col("_v").isNull()


def split_valid(payloads: DataFrame, body: str = "body", key: str = "payload_id") -> tuple[DataFrame, DataFrame]:
    """(parsed payloads with a ``_v`` variant column, reject rows (key, reason))."""
    parsed = _parsed(payloads, body)
    rejects = parsed.where(_bad(parsed, body)).select(key, F.lit(MALFORMED).alias("reason"))
    return parsed.where(~_bad(parsed, body)), rejects


def parse_price_feed(payloads: DataFrame, keep: list[str], body: str = "body") -> tuple[DataFrame, DataFrame]:
    """One row per [epoch_ms, price] pair of each body's ``prices`` array.

    Returns (points, rejects). Points carry ``keep``, ``position`` (0-based),
    ``ts`` (UTC instant of epoch_ms) and ``price`` (NULL when null).
    """
    valid, rejects = split_valid(payloads, body)
    points = valid.select(*keep, F.posexplode(F.try_variant_get("_v", "$.prices", PRICE_POINTS))
                          .alias("position", "_pair"))
    ms = F.get("_pair", 0)
    out = points.select(*keep, F.col("position").cast("int").alias("position"),
                        F.timestamp_millis(ms.cast("long")).alias("ts"),
                        ms.cast("long").alias("epoch_ms"),
                        F.get("_pair", 1).alias("price"))
    return out, rejects


def parse_news_feed(payloads: DataFrame, keep: list[str], body: str = "body") -> tuple[DataFrame, DataFrame]:
    """One row per element of each body's ``results`` array.

    Returns (items, rejects). Items carry ``keep``, ``position``,
    ``published_at`` (text), ``date`` (from its first ten characters) and
    ``title`` (unescaped, white space kept).
    """
    valid, rejects = split_valid(payloads, body)
    items = valid.select(*keep, F.posexplode(F.try_variant_get("_v", "$.results", NEWS_ITEMS))
                         .alias("position", "_item"))
    out = items.select(*keep, F.col("position").cast("int").alias("position"),
                       F.col("_item.published_at").alias("published_at"),
                       date_from_iso_prefix(F.col("_item.published_at")).alias("date"),
                       F.col("_item.title").alias("title"))
    return out, rejects
