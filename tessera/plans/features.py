"""Feature preparation of customer transactions for modelling.

``prepare_features`` fills missing amounts with their category's median,
clamps amounts to the 1st and 99th percentiles, keeps the ten most frequent
regions (others become ``OTHER``) and adds one-hot region flags. The
statistics come from ``fit_features`` and are stored as a table, so a later
batch can be prepared with exactly the same values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.features import apply_features, fit_features, one_hot
from tessera.operators.quantiles import approx_quantiles, missing
from tessera.session import join_path, new_work_dir
from tessera.sources.files import read_table, show_rows, write_csv

log = logging.getLogger(__name__)

TXN_COLUMNS = ["txn_id", "customer_id", "amount", "category", "region"]


def fit_feature_preparation(txns: DataFrame) -> DataFrame:
    """Category medians, clamping bounds and the ten most frequent regions."""
    return fit_features(txns, "amount", "category", "region", k=10)


def prepare_features(txns: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Impute, clamp and group regions; adds ``region_grouped``."""
    stats = stats if stats is not None else fit_feature_preparation(txns).cache()
    prepared = apply_features(txns.select(*TXN_COLUMNS), stats, "amount", "category", "region")
    return prepared.select(*TXN_COLUMNS, "region_grouped")


def run_fit_feature_preparation(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Fit the statistics and store them as a Parquet table; returns the stored table."""
    target = target or join_path(new_work_dir(spark, "feature_stats"), "stats")
    stats = fit_feature_preparation(read_table(spark, tables, "customer_txns"))
    stats.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_prepare_features(spark: SparkSession, tables: str, target: str | None = None,
                         show: int = 20) -> DataFrame:
    """Prepare customer_txns, write it with one-hot region flags as header CSV.

    The statistics are fitted once and stored; preparation applies the stored
    table. Returns the prepared rows (without the flag columns).
    """
    work = new_work_dir(spark, "prepare_features")
    stats = run_fit_feature_preparation(spark, tables, join_path(work, "stats"))
    # Stored once: the flags' levels, the CSV, the preview and the result all read it.
    prepare_features(read_table(spark, tables, "customer_txns"), stats).write.parquet(join_path(work, "prepared"))
    prepared = spark.read.parquet(join_path(work, "prepared"))
    flagged = one_hot(prepared, "region_grouped", "region")
    write_csv(flagged, target or join_path(work, "prepared_csv"))
    if show:
        # The first rows by txn_id: a top-k, not a sort of the whole table.
        show_rows(flagged.orderBy("txn_id").limit(show), show)
    return prepared


_IMPUTED_SQL = """
t AS (SELECT txn_id, customer_id, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
             category, region FROM customer_txns),
med AS (SELECT category, quantile_cont(amount, 0.5) AS m FROM t
        WHERE category IS NOT NULL AND amount IS NOT NULL GROUP BY category),
imp AS (SELECT t.txn_id, t.customer_id, COALESCE(t.amount, med.m) AS amount, t.category, t.region
        FROM t LEFT JOIN med USING (category)),
b AS (SELECT quantile_cont(amount, 0.01) AS lo, quantile_cont(amount, 0.99) AS hi FROM imp),
top AS (SELECT region, COUNT(*) AS n FROM t WHERE region IS NOT NULL GROUP BY region
        ORDER BY n DESC, region LIMIT 10)
"""

PREPARE_FEATURES_SQL = f"""
WITH {_IMPUTED_SQL}
SELECT txn_id, customer_id,
       CASE WHEN amount IS NULL THEN NULL WHEN amount < lo THEN lo WHEN amount > hi THEN hi
            ELSE amount END AS amount,
       category, region,
       CASE WHEN region IN (SELECT region FROM top) THEN region ELSE 'OTHER' END AS region_grouped
FROM imp, b
"""

FIT_FEATURE_PREPARATION_SQL = f"""
WITH {_IMPUTED_SQL}
SELECT 'median' AS param, category AS level, m AS number, CAST(NULL AS INTEGER) AS position FROM med
UNION ALL SELECT 'p1', NULL, lo, NULL FROM b
UNION ALL SELECT 'p99', NULL, hi, NULL FROM b
UNION ALL SELECT 'top_region', region, CAST(n AS DOUBLE),
                 CAST(ROW_NUMBER() OVER (ORDER BY n DESC, region) AS INTEGER) FROM top
"""


def approx_amount_quantiles(txns: DataFrame) -> DataFrame:
    """Estimated 1st and 99th percentiles of amounts, from a mergeable sketch."""
    probs = txns.sparkSession.createDataFrame([(0.01,), (0.99,)], "probability double")
    found = approx_quantiles(txns, "amount", [0.01, 0.99])
    # Two probability rows, so an amount-less table still yields both rows.
    return probs.join(F.broadcast(found), "probability", "left").select("probability", "value")


def run_approx_amount_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated amount percentiles of the customer_txns table of ``tables``."""
    return approx_amount_quantiles(read_table(spark, tables, "customer_txns"))


def approx_group_median(txns: DataFrame) -> DataFrame:
    """Estimated median amount per category, with the exact count of amounts."""
    keyed = txns.where(F.col("category").isNotNull() & ~missing("amount"))
    return keyed.groupBy("category").agg(
        F.percentile_approx("amount", 0.5, 10_000).alias("median"),
        F.count(F.lit(1)).alias("rows"))


def run_approx_group_median(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median amount per category of ``tables``."""
    return approx_group_median(read_table(spark, tables, "customer_txns"))
