"""Ledger, numbering, lockout and log jobs against DuckDB answers and small cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import accounts, logs
from tests.compare import assert_same_rows

ORACLE_CASES = [
    (accounts.run_settle_ledger, accounts.SETTLE_LEDGER_SQL),
    (accounts.run_account_balances, accounts.ACCOUNT_BALANCES_SQL),
    (accounts.run_number_account_ops, accounts.NUMBER_ACCOUNT_OPS_SQL),
    (accounts.run_pair_deposits_withdrawals, accounts.PAIR_DEPOSITS_WITHDRAWALS_SQL),
    (accounts.run_collect_account_amounts, accounts.COLLECT_ACCOUNT_AMOUNTS_SQL),
    (accounts.run_account_kind_map, accounts.ACCOUNT_KIND_MAP_SQL),
    (accounts.run_detect_lockouts, accounts.DETECT_LOCKOUTS_SQL),
    (logs.run_parse_log_lines, logs.PARSE_LOG_LINES_SQL),
    (logs.run_log_level_counts, logs.LOG_LEVEL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_oracle(spark, tables, odd_tables, job, sql):
    for folder in (tables, odd_tables):
        assert_same_rows(job(spark, folder), folder, sql)


def _ops(spark, rows):
    base = dt.datetime(2023, 1, 1)
    data = [(i + 1, acct, base + dt.timedelta(minutes=i), kind,
             None if amt is None else decimal.Decimal(str(amt)), base) for i, (acct, kind, amt) in enumerate(rows)]
    return spark.createDataFrame(data, "op_id long, account_id long, op_ts timestamp, kind string, "
                                       "amount decimal(14,2), received_at timestamp")


def test_ledger_small_cases(spark):
    # Made-up operations: one account follows the stated balances, another has refusals.
    ops = _ops(spark, [(1, "open", 1000), (1, "deposit", 500), (1, "withdraw", 200), (1, "withdraw", 2000),
                       (2, "open", 10), (2, " Deposit", 5), (2, "withdraw", 20), (2, "WITHDRAW", 3),
                       (2, "withdraw", 12), (2, "transfer", 1), (2, "deposit", None)])
    out = accounts.settle_ledger(ops).orderBy("op_id").collect()
    assert [(r["accepted"], float(r["balance"])) for r in out] == [
        (True, 1000.0), (True, 1500.0), (True, 1300.0), (False, 1300.0),
        (True, 10.0), (True, 15.0), (False, 15.0), (True, 12.0), (True, 0.0), (False, 0.0), (False, 0.0)]


def test_lockout_small_cases(spark):
    # Made-up sessions: success on the third try, locked, pending.
    base = dt.datetime(2023, 1, 1)
    rows = [(1, 1, "u1", base, False), (2, 1, "u1", base + dt.timedelta(seconds=1), False),
            (3, 1, "u1", base + dt.timedelta(seconds=2), True),
            (4, 2, "u2", base, False), (5, 2, "u2", base + dt.timedelta(seconds=1), False),
            (6, 2, "u2", base + dt.timedelta(seconds=2), False), (7, 2, "u2", base + dt.timedelta(seconds=3), True),
            (8, 3, "u3", base, False), (8, 3, "u3", base, False)]
    df = spark.createDataFrame([(a, s, u, t, ok, t) for a, s, u, t, ok in rows],
                               "attempt_id long, session_id long, user_name string, attempted_at timestamp, "
                               "success boolean, received_at timestamp")
    out = {r["session_id"]: (r["outcome"], r["success_attempt"], r["attempts"])
           for r in accounts.detect_lockouts(df).collect()}
    assert out == {1: ("success", 3, 3), 2: ("locked", None, 4), 3: ("pending", None, 1)}


def test_numbering_without_gaps(spark, tables):
    numbered = accounts.run_number_account_ops(spark, tables)
    gaps = numbered.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"),
                                               F.count_distinct("position").alias("d"))
    assert gaps.where((F.col("m") != F.col("n") - 1) | (F.col("d") != F.col("n"))).count() == 0


def test_log_rejects(spark, tables):
    from tessera.session import join_path, new_work_dir
    target = join_path(new_work_dir(spark, "test_logs"), "rej")
    parsed = logs.run_parse_log_lines(spark, tables, target)
    total = spark.read.parquet(f"{tables}/log_lines.parquet").count()
    assert parsed.count() + spark.read.parquet(target).count() == total
    bad = spark.createDataFrame([(1, "h", "2023-02-30 10:00:00,000 - INFO - x"),
                                 (2, "h", "2023-02-03 10:00:00,000 - info - x"),
                                 (3, "h", "2023-02-03 10:00:00,000 - INFO - "),
                                 (4, "h", "")], "line_id long, host string, line string")
    p, r = logs.parse_log_lines(bad)
    assert [row["line_id"] for row in p.collect()] == [3]
    assert sorted(row["line_id"] for row in r.collect()) == [1, 2, 4]
