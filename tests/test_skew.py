"""Skew-safe operators on a table where one key holds a third of the rows.

Each operator is compared with the plain formulation it replaces (which
would put the hot key in one task), on made-up rows.
"""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up events: key 0 holds a third of 30,000 rows, the rest spread over 500 keys.
    n = 30_000
    ids = spark.range(n)
    key = F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 500 + 1)
    ts = F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod(F.xxhash64("id"), F.lit(86_400 * 3)))
    value = (F.pmod(F.xxhash64("id", F.lit("v")), F.lit(100_000)) / 100).cast("double")
    return ids.select("id", key.alias("k"), ts.alias("ts"), value.alias("v")).cache()


def test_rank_selection_equals_percentile(spark, skewed):
    probs = [0.0, 0.01, 0.5, 0.99, 1.0]
    bracketed = exact_quantiles(skewed, "v", probs, ["k"], resolve_limit=500)
    expected = skewed.groupBy("k").agg(F.percentile("v", probs).alias("q"))
    exp = {(r["k"], p): q for r in expected.collect() for p, q in zip(probs, r["q"])}
    got = {(r["k"], r["probability"]): r["value"] for r in bracketed.collect()}
    assert set(got) == set(exp)
    for key, v in exp.items():
        assert math.isclose(got[key], v, rel_tol=1e-12, abs_tol=1e-9), (key, got[key], v)


def test_rank_selection_with_a_value_repeated_across_a_third(spark, skewed):
    # Made-up values: one value repeated across a third of the rows of one group.
    heavy = skewed.withColumn("v", F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise(F.col("v")))
    probs = [0.2, 0.34, 0.5, 0.9]
    got = {r["probability"]: r["value"] for r in exact_quantiles(heavy, "v", probs, resolve_limit=300).collect()}
    expected = heavy.agg(F.percentile("v", probs)).collect()[0][0]
    for p, v in zip(probs, expected):
        assert math.isclose(got[p], v, rel_tol=1e-12, abs_tol=1e-9), (p, got[p], v)
