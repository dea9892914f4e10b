"""Sales-feed jobs against DuckDB answers over the same tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import sales
from tests.compare import assert_same_rows, duck_rows

ORACLE_CASES = [
    (sales.run_decode_country_codes, sales.DECODE_COUNTRY_CODES_SQL),
    (sales.run_upsert_purchases, sales.UPSERT_PURCHASES_SQL),
    (sales.run_sales_summary_clean, sales.SALES_SUMMARY_CLEAN_SQL),
    (sales.run_country_month_grid, sales.COUNTRY_MONTH_GRID_SQL),
    (sales.run_customer_purchase_stats, sales.CUSTOMER_PURCHASE_STATS_SQL),
    (sales.run_min_purchases_to_target, sales.MIN_PURCHASES_TO_TARGET_SQL),
    (sales.run_distinct_countries, sales.DISTINCT_COUNTRIES_SQL),
    (sales.run_summarize_amounts, sales.SUMMARIZE_AMOUNTS_SQL),
    (sales.run_late_loaded_sales, sales.LATE_LOADED_SALES_SQL),
]


def test_sales_summary_sorted_and_exact(spark, tables):
    result = sales.run_sales_summary(spark, tables, show=0)
    assert assert_same_rows(result, tables, sales.SALES_SUMMARY_SQL, ordered=True) > 0


def test_sales_summary_on_odd_rows(spark, odd_tables):
    result = sales.run_sales_summary(spark, odd_tables, show=0)
    assert_same_rows(result, odd_tables, sales.SALES_SUMMARY_SQL, ordered=True)


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_oracle(spark, tables, odd_tables, job, sql):
    for folder in (tables, odd_tables):
        assert_same_rows(job(spark, folder), folder, sql)


def test_copies_do_not_change_unique_customers(spark, tables):
    purchases = spark.read.parquet(f"{tables}/purchases.parquet")
    once = sales.sales_summary(purchases).select("country", "year", "month", "unique_customers")
    twice = sales.sales_summary(purchases.unionByName(purchases.limit(500))).select(
        "country", "year", "month", "unique_customers")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_approx_customers_within_five_percent(spark, tables):
    approx = sales.run_approx_monthly_customers(spark, tables)
    cols, exact = duck_rows(tables, """
        SELECT country, CAST(year(sale_date) AS INTEGER), CAST(month(sale_date) AS INTEGER),
               COUNT(DISTINCT customer_id) FROM purchases GROUP BY ALL""")
    exact_by_key = {(r[0], r[1], r[2]): r[3] for r in exact}
    got = {(r[0], r[1], r[2]): r[3] for r in approx.collect()}
    assert set(got) == set(exact_by_key)
    for key, n in exact_by_key.items():
        assert abs(got[key] - n) <= round(0.05 * n), (key, got[key], n)


def test_min_purchases_small_cases(spark):
    # Made-up amounts; expected answers follow the running-sum rule.
    rows = [(1, 5.0), (1, 1.0), (1, 3.0), (1, 4.0),
            (2, 1.0), (2, 1.0), (2, 1.0), (2, 1.0),
            (3, 10.0), (3, 20.0), (3, 30.0),
            (4, 2.0), (4, 2.0), (4, 2.0),
            (5, None), (5, -3.0)]
    df = spark.createDataFrame(rows, "customer_id long, amount double")
    out = {r[0]: r[1] for r in sales.min_purchases_to_target(df, 7).collect()}
    assert out == {1: 2, 2: -1, 3: 1, 4: -1, 5: -1}
    three = {r[0]: r[1] for r in sales.min_purchases_to_target(df, 3).collect()}
    assert three[2] == 3 and three[3] == 1
    zero = {r[0]: r[1] for r in sales.min_purchases_to_target(df, 0).collect()}
    assert zero[1] == 1 and zero[5] == -1


def test_results_survive_repartitioning(spark, tables):
    from tessera.plans import accounts
    purchases = spark.read.parquet(f"{tables}/purchases.parquet")
    ops = spark.read.parquet(f"{tables}/account_ops.parquet")
    for build, base in [(sales.sales_summary, purchases), (sales.sales_summary_clean, purchases),
                        (accounts.settle_ledger, ops), (accounts.number_account_ops, ops)]:
        one = build(base.repartition(1))
        many = build(base.repartition(13, "loaded_at" if "loaded_at" in base.columns else "received_at"))
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_scale_conf_bounds():
    from tessera.session import scale_conf
    small = scale_conf(10 << 20, 8)
    huge = scale_conf(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(huge["spark.sql.shuffle.partitions"]) == 100_000
