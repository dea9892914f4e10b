"""Feature preparation and customer set jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators.features import (apply_features, collapse_rare, fit_features,
                                         impute_group_median, one_hot, winsorize)
from tessera.operators.quantiles import exact_quantiles, select_ranks
from tessera.plans import customers, features
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("job,sql", [
    (features.run_prepare_features, features.PREPARE_FEATURES_SQL),
    (features.run_fit_feature_preparation, features.FIT_FEATURE_PREPARATION_SQL),
    (customers.run_common_customers, customers.COMMON_CUSTOMERS_SQL),
    (customers.run_customers_only_in_purchases, customers.CUSTOMERS_ONLY_IN_PURCHASES_SQL),
    (customers.run_customers_in_one_source, customers.CUSTOMERS_IN_ONE_SOURCE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_oracle(spark, tables, odd_tables, job, sql):
    for folder in (tables, odd_tables):
        assert_same_rows(job(spark, folder), folder, sql)


def test_small_imputation_and_bounds(spark):
    # Made-up groups: A has 10, 20 and a gap; B has 30, 1000, 40 and NaN; C is empty.
    rows = [(1, "A", 10.0), (2, "A", 20.0), (3, "A", None), (4, "B", 30.0), (5, "B", 1000.0),
            (6, "B", 40.0), (7, "B", float("nan")), (8, "C", None)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    imputed = {r["id"]: r["v"] for r in impute_group_median(df, "v", "g").collect()}
    assert imputed[3] == 15.0 and imputed[7] == 40.0 and imputed[8] is None
    clamped = {r["id"]: r["v"] for r in winsorize(impute_group_median(df, "v", "g"), "v").collect()}
    assert math.isclose(clamped[1], 10.3, abs_tol=1e-9)
    assert math.isclose(clamped[5], 942.4, abs_tol=1e-9)
    assert clamped[8] is None


def test_exact_quantiles_match_duckdb_with_narrowing(spark, tables):
    # A low resolve limit forces several narrowing rounds of the rank selection.
    txns = spark.read.parquet(f"{tables}/customer_txns.parquet")
    from tessera.operators import quantiles as q
    data, keys = q._present(txns, "amount", ["category"])
    counts = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    targets = counts.select(*keys, "_n", F.explode(F.array(F.lit(1).cast("long"), F.lit(17).cast("long"),
                                                           F.floor(F.col("_n") / 2).cast("long"),
                                                           F.col("_n"))).alias("_k"))
    got = {(r["category"], r["_k"]): r["_value"]
           for r in select_ranks(data, keys, targets, resolve_limit=50).collect()}
    _, rows = duck_rows(tables, """
        WITH v AS (SELECT category, amount, ROW_NUMBER() OVER (PARTITION BY category ORDER BY amount) AS k,
                          COUNT(*) OVER (PARTITION BY category) AS n
                   FROM customer_txns WHERE amount IS NOT NULL AND NOT isnan(amount))
        SELECT category, k, amount FROM v WHERE k IN (1, 17, n, n // 2)""")
    expected = {(r[0], r[1]): r[2] for r in rows}
    assert got == expected


def test_feature_laws(spark, tables):
    txns = spark.read.parquet(f"{tables}/customer_txns.parquet")
    prepared = features.prepare_features(txns)
    flagged = one_hot(prepared, "region_grouped", "region")
    flags = [c for c in flagged.columns if c.startswith("region_") and c != "region_grouped"]
    assert len(flags) == 11
    ones = flagged.select(sum(F.col(c).cast("int") for c in flags).alias("n")).distinct().collect()
    assert [r["n"] for r in ones] == [1]
    joined = prepared.alias("p").join(txns.alias("t"), "txn_id")
    changed = joined.where(~F.col("p.amount").eqNullSafe(F.col("t.amount")))
    stats = {r["param"]: r["number"] for r in features.fit_feature_preparation(txns).collect()
             if r["param"] in ("p1", "p99")}
    out_of_range = changed.where(F.col("t.amount").isNotNull() & ~F.isnan("t.amount")
                                 & F.col("t.amount").between(stats["p1"], stats["p99"]))
    assert out_of_range.count() == 0


def test_approx_quantiles_rank_bounds(spark, tables):
    txns = spark.read.parquet(f"{tables}/customer_txns.parquet")
    got = {r["probability"]: r["value"] for r in features.approx_amount_quantiles(txns).collect()}
    _, rows = duck_rows(tables, "SELECT amount FROM customer_txns WHERE amount IS NOT NULL AND NOT isnan(amount) ORDER BY amount")
    values = [r[0] for r in rows]
    n = len(values)
    for p, v in got.items():
        exact_rank = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.001 * n


def test_approx_group_median_rank_bounds(spark, tables):
    txns = spark.read.parquet(f"{tables}/customer_txns.parquet")
    got = features.approx_group_median(txns).collect()
    _, rows = duck_rows(tables, """SELECT category, amount FROM customer_txns
        WHERE category IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) ORDER BY category, amount""")
    by_cat: dict = {}
    for c, a in rows:
        by_cat.setdefault(c, []).append(a)
    assert {r["category"] for r in got} == set(by_cat)
    for r in got:
        values = by_cat[r["category"]]
        m = len(values)
        assert r["rows"] == m
        ranks = [i + 1 for i, x in enumerate(values) if x == r["median"]]
        assert min(abs(k - math.ceil(m / 2)) for k in ranks) <= 0.01 * m


def test_one_hot_keeps_level_names(spark):
    df = spark.createDataFrame([("Región 1",), ("Sur-1",), ("Sur 1",), ("sur 1",), (None,)], "c string")
    flagged = one_hot(df, "c", "c")
    assert flagged.columns == ["c", "c_Región 1", "c_Sur 1", "c_Sur-1", "c_sur 1_2"]
    assert {r[0]: sum(r[1:]) for r in flagged.collect()} == {"Región 1": 1, "Sur-1": 1, "Sur 1": 1, "sur 1": 1, None: 0}


def test_stats_reused_for_a_later_batch(spark, tables):
    txns = spark.read.parquet(f"{tables}/customer_txns.parquet")
    stats = fit_features(txns, "amount", "category", "region").cache()
    first = apply_features(txns.where("txn_id % 2 = 0"), stats, "amount", "category", "region")
    whole = apply_features(txns, stats, "amount", "category", "region")
    assert first.exceptAll(whole.where("txn_id % 2 = 0")).count() == 0
    assert collapse_rare(txns, "region", 3).select("region_grouped").distinct().count() == 4


@pytest.mark.parametrize("limit", [50, 10_000_000])
def test_exact_quantiles_both_paths_match_duckdb(spark, tables, limit):
    txns = spark.read.parquet(f"{tables}/customer_txns.parquet")
    got = {(r["category"], r["probability"]): r["value"]
           for r in exact_quantiles(txns, "amount", [0.01, 0.5, 0.99], ["category"], resolve_limit=limit).collect()}
    _, rows = duck_rows(tables, """
        SELECT category, quantile_cont(amount, [0.01, 0.5, 0.99]) FROM customer_txns
        WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY category""")
    expected = {(r[0], p): v for r in rows for p, v in zip([0.01, 0.5, 0.99], r[1])}
    assert set(got) == set(expected)
    for key, v in expected.items():
        assert math.isclose(got[key], v, rel_tol=1e-9, abs_tol=1e-9), (key, got[key], v)


def test_exact_quantiles_read_the_rows_four_times(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    values = spark.range(5_000).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("v"))
    counted = values.mapInArrow(count, "g long, v double")
    got = {r["g"]: r["value"] for r in exact_quantiles(counted, "v", [0.5], ["g"], resolve_limit=1_000).collect()}
    assert got == {0: 2499.0, 1: 2500.0}
    assert read.value == 4 * 5_000  # to count, to narrow, to verify and to rank
