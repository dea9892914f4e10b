"""Ledger jobs over account operations, and lockout decisions over login attempts.

Operations may be delivered more than once; rows sharing an ``op_id`` (or an
``attempt_id``) are copies, so every job first keeps one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import ordered_list
from tessera.operators.ledger import lockout_outcomes, normalized_kind, settle
from tessera.operators.windows import join_on_keys, number_rows
from tessera.sources.files import read_table

OP_COLUMNS = ["op_id", "account_id", "op_ts", "kind", "amount"]


def distinct_ops(ops: DataFrame) -> DataFrame:
    """One row per op_id.

    Re-delivered rows are exact copies, so a distinct over the whole row
    (a hash aggregation, combined map-side) keeps one row per op_id.
    """
    return ops.distinct()


def _ops(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_ops(read_table(spark, tables, "account_ops"))


def hour_bucket(ts: str) -> F.Column:
    """Hour of a timestamp: a coarse order key that splits a busy account into buckets."""
    return F.date_trunc("hour", F.col(ts))


# ---------------------------------------------------------------- ledger

def settle_ledger(ops: DataFrame) -> DataFrame:
    """Replay each account in (op_ts, op_id) order; refuse overdrawing withdrawals."""
    # Copies of an operation are dropped inside the fold's single shuffle by account.
    settled = settle(ops.select(*OP_COLUMNS, "received_at"), "account_id", ["op_ts", "op_id"],
                     "kind", "amount", distinct_rows=True)
    return settled.select(*OP_COLUMNS, "accepted", "balance")


def run_settle_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Ledger replay over the account_ops table of ``tables``."""
    return settle_ledger(read_table(spark, tables, "account_ops"))


def ledger_fold_sql(order: str, arrival: bool = False) -> str:
    """Recursive SQL that folds each account's operations in ``order`` (a SQL order list).

    With ``arrival``, the result also carries received_at and the late flag:
    an operation is late when an earlier one in that order has a later op_ts.
    """
    extra_cols = ", s.received_at" if arrival else ""
    late_col = ", s.late" if arrival else ""
    return f"""
WITH RECURSIVE ops AS (SELECT DISTINCT op_id, account_id, op_ts, kind, amount, received_at FROM account_ops),
seq AS (SELECT op_id, account_id, op_ts, received_at, kind, amount, lower(trim(kind)) AS k,
               ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY {order}) AS n,
               COALESCE(op_ts < MAX(op_ts) OVER (PARTITION BY account_id ORDER BY {order}
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
        FROM ops),
fold AS (
  SELECT s.account_id, s.n, s.op_id,
         CASE WHEN s.amount IS NULL THEN false WHEN s.k IN ('open', 'deposit') THEN true
              WHEN s.k = 'withdraw' THEN s.amount <= 0 ELSE false END AS accepted,
         CAST(CASE WHEN s.amount IS NULL THEN 0 WHEN s.k IN ('open', 'deposit') THEN s.amount
                   WHEN s.k = 'withdraw' AND s.amount <= 0 THEN -s.amount ELSE 0 END AS DECIMAL(18,2)) AS balance
  FROM seq s WHERE s.n = 1
  UNION ALL
  SELECT s.account_id, s.n, s.op_id,
         CASE WHEN s.amount IS NULL THEN false WHEN s.k IN ('open', 'deposit') THEN true
              WHEN s.k = 'withdraw' THEN s.amount <= f.balance ELSE false END,
         CAST(f.balance + CASE WHEN s.amount IS NULL THEN 0 WHEN s.k IN ('open', 'deposit') THEN s.amount
                   WHEN s.k = 'withdraw' AND s.amount <= f.balance THEN -s.amount ELSE 0 END AS DECIMAL(18,2))
  FROM fold f JOIN seq s ON s.account_id = f.account_id AND s.n = f.n + 1)
SELECT s.op_id, s.account_id, s.op_ts{extra_cols}, s.kind, s.amount, fold.accepted, fold.balance{late_col}
FROM fold JOIN seq s USING (op_id)
"""


SETTLE_LEDGER_SQL = ledger_fold_sql("op_ts, op_id")


def account_balances(ops: DataFrame) -> DataFrame:
    """Per account after the replay: closing balance, accepted and refused counts, last op_ts."""
    settled = settle_ledger(ops)
    return settled.groupBy("account_id").agg(
        F.max_by("balance", F.struct("op_ts", "op_id")).alias("balance"),
        F.count_if("accepted").alias("accepted_ops"),
        F.count_if(~F.col("accepted")).alias("refused_ops"),
        F.max("op_ts").alias("last_op_ts"))


def run_account_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Closing balances over the account_ops table of ``tables``."""
    return account_balances(read_table(spark, tables, "account_ops"))


ACCOUNT_BALANCES_SQL = f"""
WITH s AS ({ledger_fold_sql("op_ts, op_id")})
SELECT account_id, arg_max(balance, (op_ts, op_id)) AS balance,
       COUNT(*) FILTER (WHERE accepted) AS accepted_ops, COUNT(*) FILTER (WHERE NOT accepted) AS refused_ops,
       MAX(op_ts) AS last_op_ts
FROM s GROUP BY account_id
"""


# ---------------------------------------------------------------- numbering

def number_account_ops(ops: DataFrame) -> DataFrame:
    """Position of each operation within its account, from 0, in (op_ts, op_id) order.

    Accounts are numbered per hour bucket in parallel, then shifted by the
    operation count of their earlier hours.
    """
    numbered = number_rows(ops.select("op_id", "account_id", "op_ts"), ["account_id"], ["op_ts", "op_id"],
                           name="position", start=0, bucket=hour_bucket("op_ts"), drop_copies=True)
    return numbered.select("op_id", "account_id", F.col("position").cast("long"))


def run_number_account_ops(spark: SparkSession, tables: str) -> DataFrame:
    """Per-account operation numbers over the account_ops table of ``tables``."""
    return number_account_ops(read_table(spark, tables, "account_ops"))


NUMBER_ACCOUNT_OPS_SQL = """
SELECT op_id, account_id, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY op_ts, op_id) - 1 AS position
FROM (SELECT DISTINCT op_id, account_id, op_ts FROM account_ops)
"""


def pair_by_position(left: DataFrame, right: DataFrame, by: list[str], order_by: list[str],
                     left_prefix: str, right_prefix: str, cols: list[str],
                     bucket_col: str | None = None, drop_copies: bool = False) -> DataFrame:
    """Pair the n-th rows of two inputs per ``by`` group, stopping at the shorter list.

    Rows are shuffled twice: to be numbered, and to meet the row of their number.
    """
    def numbered(df: DataFrame, prefix: str) -> DataFrame:
        bucket = hour_bucket(bucket_col) if bucket_col else None
        n = number_rows(df, by, order_by, name="n", start=1, bucket=bucket, drop_copies=drop_copies)
        return n.select(*by, F.col("n").cast("int").alias("n"),
                        *[F.col(c).alias(f"{prefix}_{c}") for c in cols])
    return join_on_keys(numbered(left, left_prefix), numbered(right, right_prefix), [*by, "n"])


def pair_deposits_withdrawals(ops: DataFrame) -> DataFrame:
    """Each account's n-th deposit next to its n-th withdrawal."""
    kind = normalized_kind("kind")
    deposits, withdrawals = (ops.where(kind == name).select("op_id", "account_id", "op_ts", "amount")
                             for name in ("deposit", "withdraw"))
    pairs = pair_by_position(deposits, withdrawals, ["account_id"], ["op_ts", "op_id"],
                             "deposit", "withdraw", ["op_id", "amount"], bucket_col="op_ts", drop_copies=True)
    return pairs.select("account_id", "n", "deposit_op_id", "deposit_amount", "withdraw_op_id", "withdraw_amount")


def run_pair_deposits_withdrawals(spark: SparkSession, tables: str) -> DataFrame:
    """Deposit and withdrawal pairs over the account_ops table of ``tables``."""
    return pair_deposits_withdrawals(read_table(spark, tables, "account_ops"))


PAIR_DEPOSITS_WITHDRAWALS_SQL = """
WITH o AS (SELECT DISTINCT op_id, account_id, op_ts, lower(trim(kind)) AS k, amount FROM account_ops),
d AS (SELECT account_id, op_id, amount, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY op_ts, op_id) AS n
      FROM o WHERE k = 'deposit'),
w AS (SELECT account_id, op_id, amount, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY op_ts, op_id) AS n
      FROM o WHERE k = 'withdraw')
SELECT d.account_id, CAST(d.n AS INTEGER) AS n, d.op_id AS deposit_op_id, d.amount AS deposit_amount,
       w.op_id AS withdraw_op_id, w.amount AS withdraw_amount
FROM d JOIN w ON d.account_id = w.account_id AND d.n = w.n
"""


# ---------------------------------------------------------------- lists and maps

def collect_account_amounts(ops: DataFrame) -> DataFrame:
    """Per account, its operation amounts in (op_ts, op_id) order, NULLs kept.

    One shuffle by account: copies are dropped and the list is built within
    that partitioning (each account's list is one output row in any case).
    """
    per_account = ops.select("account_id", "op_id", "op_ts", "amount").repartition("account_id").distinct()
    return (per_account.groupBy("account_id")
            .agg(ordered_list(F.struct("op_ts", "op_id"), "amount").alias("amounts")))


def run_collect_account_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-account amount lists over the account_ops table of ``tables``."""
    return collect_account_amounts(read_table(spark, tables, "account_ops"))


COLLECT_ACCOUNT_AMOUNTS_SQL = """
SELECT account_id, list(amount ORDER BY op_ts, op_id) AS amounts
FROM (SELECT DISTINCT op_id, account_id, op_ts, amount FROM account_ops) GROUP BY account_id
"""


def account_kind_map(ops: DataFrame) -> DataFrame:
    """Per account, a map from normalized kind to its number of operations."""
    per_kind = (distinct_ops(ops).groupBy("account_id", normalized_kind("kind").alias("k"))
                .agg(F.count(F.lit(1)).alias("n")))
    return per_kind.groupBy("account_id").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "n"))).alias("kind_counts"))


def run_account_kind_map(spark: SparkSession, tables: str) -> DataFrame:
    """Per-account kind counts over the account_ops table of ``tables``."""
    return account_kind_map(read_table(spark, tables, "account_ops"))


ACCOUNT_KIND_MAP_SQL = """
SELECT account_id, map_from_entries(list(struct_pack(k := k, v := n))) AS kind_counts
FROM (SELECT account_id, lower(trim(kind)) AS k, COUNT(*) AS n
      FROM (SELECT DISTINCT op_id, account_id, kind FROM account_ops) GROUP BY ALL)
GROUP BY account_id
"""


# ---------------------------------------------------------------- lockouts

def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id (re-delivered rows are exact copies)."""
    return attempts.distinct()


def detect_lockouts(attempts: DataFrame) -> DataFrame:
    """Per session: success within three attempts, locked after three failures, or pending."""
    return lockout_outcomes(distinct_attempts(attempts), "session_id", ["attempted_at", "attempt_id"],
                            "success", "attempt_id", "user_name")


def run_detect_lockouts(spark: SparkSession, tables: str) -> DataFrame:
    """Lockout decisions over the login_attempts table of ``tables``."""
    return detect_lockouts(read_table(spark, tables, "login_attempts"))


def lockout_sql(order: str) -> str:
    """SQL for lockout outcomes with attempts ordered by ``order`` within each session."""
    return f"""
WITH a AS (SELECT * FROM login_attempts QUALIFY ROW_NUMBER() OVER (PARTITION BY attempt_id ORDER BY received_at) = 1),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY {order}) AS k FROM a),
s AS (SELECT session_id, COUNT(*) AS attempts,
             MIN(k) FILTER (WHERE k <= 3 AND success) AS first_ok,
             COUNT(*) FILTER (WHERE k <= 3) AS counted,
             MIN(user_name) FILTER (WHERE k = 1) AS user_name
      FROM n GROUP BY session_id)
SELECT session_id, user_name, attempts,
       CASE WHEN first_ok IS NOT NULL THEN 'success' WHEN counted >= 3 THEN 'locked' ELSE 'pending' END AS outcome,
       CAST(first_ok AS INTEGER) AS success_attempt
FROM s
"""


DETECT_LOCKOUTS_SQL = lockout_sql("attempted_at, attempt_id")
