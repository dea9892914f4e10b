"""Seeded synthetic inputs: a sales feed and a transactions table of any size.

Rows are generated by ``spark.range`` in parallel; every random draw is a
uniform number derived from ``xxhash64(id, seed, column tag)``, so a row's
values depend only on its id and the seed — the same on any cluster and
after any task retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.countries import COUNTRY_BY_CODE

_SPAN = float(1 << 53)


def uniform(seed: int, tag: str) -> Column:
    """A uniform draw in [0, 1) from the row id, the seed and a per-column tag."""
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(tag))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SPAN)


def uniform_int(seed: int, tag: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high]."""
    return (F.floor(uniform(seed, tag) * (high - low + 1)) + low).cast("long")


def standard_normal(seed: int, tag: str) -> Column:
    """A standard normal draw (Box-Muller on two hashed uniforms)."""
    u1 = F.greatest(uniform(seed, tag + ":1"), F.lit(1e-300))
    u2 = uniform(seed, tag + ":2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def generate_sales(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` sales of 2023: customer 0-999,999, one of five countries, a day, amount in [0, 1000).

    Columns: id, customer_id, country, sale_date, amount (two decimals).
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    code = uniform_int(seed, "country", 0, len(COUNTRY_BY_CODE) - 1)
    country = F.element_at(F.array(*[F.lit(v) for v in COUNTRY_BY_CODE.values()]), (code + 1).cast("int"))
    return ids.select(
        "id",
        uniform_int(seed, "customer", 0, 999_999).cast("int").alias("customer_id"),
        country.alias("country"),
        F.date_add(F.lit("2023-01-01").cast("date"), uniform_int(seed, "day", 0, 364).cast("int")).alias("sale_date"),
        (F.floor(uniform(seed, "amount") * 100_000) / 100).alias("amount"))


def generate_transactions(spark: SparkSession, n: int, seed: int = 42, n_missing: int = 5000,
                          partitions: int | None = None) -> DataFrame:
    """``n`` transactions: customer 1-99,999, normal(500, 200) amount, category A-E, region 1-500.

    Exactly ``min(n_missing, n)`` amounts are missing: those whose position
    under a fixed permutation of the ids (an affine map modulo ``n``) falls
    below ``n_missing``.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    step = _coprime_step(n, seed)
    permuted = F.pmod(F.col("id") * F.lit(step) + F.lit(seed % max(n, 1)), F.lit(max(n, 1)))
    amount = F.round(F.lit(500.0) + F.lit(200.0) * standard_normal(seed, "amount"), 2)
    return ids.select(
        F.col("id").alias("txn_id"),
        uniform_int(seed, "customer", 1, 99_999).alias("customer_id"),
        F.when(permuted >= n_missing, amount).alias("amount"),
        F.element_at(F.array(*[F.lit(c) for c in "ABCDE"]),
                     (uniform_int(seed, "category", 0, 4) + 1).cast("int")).alias("category"),
        F.concat(F.lit("Region_"), uniform_int(seed, "region", 1, 500).cast("string")).alias("region"))


def _coprime_step(n: int, seed: int) -> int:
    step = (seed * 2654435761 + 1) % max(n, 1) or 1
    while math.gcd(step, max(n, 1)) != 1:
        step += 1
    return step
