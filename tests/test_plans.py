"""Plan checks: Python runs only where a job needs it, and no job funnels a fact table
through a single partition."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import accounts, articles, baskets, customers, feeds, logs, sales, signups

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _jobs(spark, folder):
    def t(name):
        return spark.read.parquet(f"{folder}/{name}.parquet")

    return {
        "sales_summary": sales.sales_summary(t("purchases")),
        "customer_purchase_stats": sales.customer_purchase_stats(t("purchases")),
        "min_purchases_to_target": sales.min_purchases_to_target(t("purchases")),
        "approx_monthly_customers": sales.approx_monthly_customers(t("purchases")),
        "decode_country_codes": sales.decode_country_codes(t("purchases")),
        "common_customers": customers.common_rows(customers.distinct_customers(t("purchases")),
                                                  customers.distinct_customers(t("customer_txns")),
                                                  ["customer_id"]),
        "number_account_ops": accounts.number_account_ops(t("account_ops")),
        "pair_deposits_withdrawals": accounts.pair_deposits_withdrawals(t("account_ops")),
        "detect_lockouts": accounts.detect_lockouts(t("login_attempts")),
        "word_frequencies": articles.word_frequencies(t("articles"), "content"),
        "profile_articles": articles.profile_articles(t("articles")),
        "price_baskets": baskets.price_baskets(t("basket_lines"), t("price_list")),
        "log_level_counts": logs.log_level_counts(t("log_lines")),
        "merge_market_feeds": feeds.merge_market_feeds(t("price_payloads"), t("news_payloads"))[0],
        "audit_password_policy": signups.audit_password_policy(t("signups")),
    }


def test_no_python_and_no_single_partition(spark, tables):
    for name, df in _jobs(spark, tables).items():
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "SinglePartition" not in plan, name


@pytest.mark.parametrize("name", ["settle_ledger"])
def test_ledger_folds_in_python_per_partition(spark, tables, name):
    plan = _plan(accounts.settle_ledger(spark.read.parquet(f"{tables}/account_ops.parquet")))
    assert "MapInPandas" in plan and "SinglePartition" not in plan


def test_scans_are_pruned(spark, tables):
    plan = _plan(sales.sales_summary(spark.read.parquet(f"{tables}/purchases.parquet")))
    assert "ReadSchema: struct<customer_id:bigint,country:string,sale_date:date,amount:double>" in plan
    period = _plan(articles.filter_articles_by_period(spark.read.parquet(f"{tables}/articles.parquet")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in period


def test_jobs_compute_days_in_utc(spark, tables):
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        out = logs.run_log_level_counts(spark, tables)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert out.count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ledger_and_amount_lists_shuffle_once(spark, tables):
    ops = spark.read.parquet(f"{tables}/account_ops.parquet")
    for df in (accounts.settle_ledger(ops), accounts.collect_account_amounts(ops)):
        plan = _plan(df)
        assert plan.count("Arguments: hashpartitioning") == 1, plan


def _row_shuffles(spark, df, column: str) -> int:
    """Exchanges that carry ``column``, each counted once however often it is read."""
    # The plan for tables too large to broadcast; without adaptive execution it shows which exchanges are shared.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        plan = _plan(df.select("*"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    nodes = plan.split("\n\n")
    return sum(1 for node in nodes if ") Exchange" in node and f"{column}#" in node)


def test_numbering_shuffles_the_rows_once(spark, tables):
    ops = spark.read.parquet(f"{tables}/account_ops.parquet")
    assert _row_shuffles(spark, accounts.number_account_ops(ops), "op_id") == 1
    # Deposits and withdrawals are numbered, then brought together: two shuffles of either.
    assert _row_shuffles(spark, accounts.pair_deposits_withdrawals(ops), "op_id") == 4


def test_running_target_shuffles_large_amounts_once(spark, tables):
    """Only small amounts are counted by value; the others go to their customer, from each task no more than can matter."""
    plan = _plan(sales.min_purchases_to_target(spark.read.parquet(f"{tables}/purchases.parquet")))
    assert "GreaterThanOrEqual(amount,3.17)" in plan and "Or(IsNull(amount),LessThan(amount,3.17))" in plan
    assert plan.count("row_number(), 635, Partial") == 1
