"""Jobs over the sales feed (``purchases``).

The flagship job is the sales summary: total sales and unique customers per
stored country and calendar month, written as a sorted Parquet result. The
other jobs keep a current-state copy of the feed (latest load of each
purchase wins), clean country spellings, fill the country-by-month grid and
report per-customer statistics.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.countries import decode_country, normalize_country
from tessera.operators.aggregates import MONEY, group_stats, monthly_totals
from tessera.operators.quantiles import exact_quantiles, missing
from tessera.operators.windows import global_row_number, latest_per_key, min_rows_to_target
from tessera.session import join_path, new_work_dir
from tessera.sources.files import read_table, show_rows, write_parquet
from tessera.sources.tables import merge_latest, read_current

log = logging.getLogger(__name__)

PURCHASE_COLUMNS = ["purchase_id", "customer_id", "country", "country_code",
                    "sale_date", "amount", "loaded_at"]


# ---------------------------------------------------------------- sales summary

def sales_summary(purchases: DataFrame) -> DataFrame:
    """Total sales and unique customers per stored country, year and month.

    Every row counts as stored. Countries compare exactly; NULL country is a
    group. Sorted by country (NULL first), year and month.
    """
    totals = monthly_totals(purchases, ["country"], "sale_date", "amount", "customer_id")
    return (totals.select("country", "year", "month", "total_sales", "unique_customers")
                  .orderBy(F.asc_nulls_first("country"), "year", "month"))


SALES_SUMMARY_SQL = """
SELECT country,
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM purchases
GROUP BY ALL
ORDER BY country NULLS FIRST, year, month
"""


def run_sales_summary(spark: SparkSession, tables: str, target: str | None = None,
                      show: int = 20) -> DataFrame:
    """Read the feed, summarize, write the sorted summary as Parquet and report timing.

    ``target`` is replaced; by default a fresh folder below the shared
    checkpoint root is used. Returns the written summary.
    """
    start = time.perf_counter()
    target = target or join_path(new_work_dir(spark, "sales_summary"), "summary")
    summary = sales_summary(read_table(spark, tables, "purchases"))
    write_parquet(summary.coalesce(1), target)
    written = spark.read.parquet(target).orderBy(F.asc_nulls_first("country"), "year", "month")
    if show:
        show_rows(written, show)
    elapsed = time.perf_counter() - start
    log.info("sales summary written to %s in %.2f s", target, elapsed)
    if show:
        print(f"sales summary written to {target} in {elapsed:.2f} s")
    return written


# ---------------------------------------------------------------- country codes

def decode_country_codes(purchases: DataFrame) -> DataFrame:
    """Each purchase's country code decoded to its name, "Otro" as fallback."""
    return purchases.select("purchase_id", "loaded_at", "country_code",
                            decode_country("country_code").alias("country_name"))


DECODE_COUNTRY_CODES_SQL = """
SELECT purchase_id, loaded_at, country_code,
       CASE country_code WHEN 0 THEN 'Chile' WHEN 1 THEN 'México' WHEN 2 THEN 'Argentina'
                         WHEN 3 THEN 'Perú' WHEN 4 THEN 'Colombia' ELSE 'Otro' END AS country_name
FROM purchases
"""


def run_decode_country_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded country names of every purchase of ``tables``."""
    return decode_country_codes(read_table(spark, tables, "purchases"))


# ---------------------------------------------------------------- current state

def current_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id: the row with the latest ``loaded_at``."""
    return latest_per_key(purchases, ["purchase_id"], "loaded_at")


def run_upsert_purchases(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Merge the feed into a current-state table keyed by purchase_id and return it."""
    target = target or join_path(new_work_dir(spark, "upsert_purchases"), "purchases_current")
    merge_latest(spark, read_table(spark, tables, "purchases").select(*PURCHASE_COLUMNS),
                 target, ["purchase_id"], "loaded_at")
    return read_current(spark, target, ["purchase_id"], "loaded_at")


UPSERT_PURCHASES_SQL = """
SELECT DISTINCT p.purchase_id, p.customer_id, p.country, p.country_code, p.sale_date, p.amount, p.loaded_at
FROM purchases p
JOIN (SELECT purchase_id, max(loaded_at) AS loaded_at FROM purchases GROUP BY purchase_id) m
  USING (purchase_id, loaded_at)
"""


# ---------------------------------------------------------------- clean summary

def sales_summary_clean(purchases: DataFrame) -> DataFrame:
    """Monthly sales, purchases and unique customers per normalized country.

    Works on the current version of each purchase; country spellings are
    trimmed, composed to NFC and matched to the known names ignoring case.
    """
    current = normalize_country(current_purchases(purchases), "country", "country_norm",
                                spellings_from=purchases)
    totals = monthly_totals(current.drop("country").withColumnRenamed("country_norm", "country"),
                            ["country"], "sale_date", "amount", "customer_id")
    return totals.select("country", "year", "month", "total_sales",
                         F.col("rows").alias("purchases"), "unique_customers")


def run_sales_summary_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly summary per normalized country over the current purchases of ``tables``."""
    return sales_summary_clean(read_table(spark, tables, "purchases"))


# The oracle normalizes the stored spellings with the same rule as the job;
# DuckDB's nfc_normalize composes accents, and trim removes padding.
_CLEAN_COUNTRY_SQL = """
CASE
  WHEN country IS NULL OR trim(nfc_normalize(country)) = '' THEN NULL
  WHEN lower(trim(nfc_normalize(country))) = lower('Chile') THEN 'Chile'
  WHEN lower(trim(nfc_normalize(country))) = lower('México') THEN 'México'
  WHEN lower(trim(nfc_normalize(country))) = lower('Argentina') THEN 'Argentina'
  WHEN lower(trim(nfc_normalize(country))) = lower('Perú') THEN 'Perú'
  WHEN lower(trim(nfc_normalize(country))) = lower('Colombia') THEN 'Colombia'
  WHEN lower(trim(nfc_normalize(country))) = lower('Otro') THEN 'Otro'
  ELSE trim(nfc_normalize(country))
END
"""

_CURRENT_SQL = """
SELECT DISTINCT p.* FROM purchases p
JOIN (SELECT purchase_id, max(loaded_at) AS loaded_at FROM purchases GROUP BY purchase_id) m
  USING (purchase_id, loaded_at)
"""

SALES_SUMMARY_CLEAN_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
norm AS (SELECT *, {_CLEAN_COUNTRY_SQL} AS country_norm FROM cur)
SELECT country_norm AS country,
       CAST(year(sale_date) AS INTEGER) AS year,
       CAST(month(sale_date) AS INTEGER) AS month,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_sales,
       COUNT(*) AS purchases,
       COUNT(DISTINCT customer_id) AS unique_customers
FROM norm GROUP BY ALL
"""


# ---------------------------------------------------------------- month grid

def country_month_grid(purchases: DataFrame) -> DataFrame:
    """Every normalized country crossed with every month of the sales span.

    Cells without sales carry 0.0 sales and 0 purchases. The grid is built by
    exploding each country's month sequence (countries times months rows, as
    the report requires), then joined to the per-cell totals.
    """
    current = normalize_country(current_purchases(purchases), "country", "country_norm",
                                spellings_from=purchases)
    kept = current.where(F.col("country_norm").isNotNull())
    cells = (kept.groupBy(F.col("country_norm").alias("country"),
                          F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
                 .agg(F.sum(F.col("amount").cast(MONEY)).alias("_sales"),
                      F.count(F.lit(1)).alias("purchases"))
                 .cache())
    month_start = F.make_date("year", "month", F.lit(1))
    span = cells.groupBy().agg(F.min(month_start).alias("_first"), F.max(month_start).alias("_last"))
    countries = cells.select("country").distinct()
    months = F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    # ``span`` is one row; the join on a constant key hands it to every country.
    grid = (countries.withColumn("_one", F.lit(1))
                     .join(F.broadcast(span.withColumn("_one", F.lit(1))), "_one")
                     .select("country", months)
                     .select("country", F.year("_m").alias("year"), F.month("_m").alias("month")))
    return (grid.join(cells, ["country", "year", "month"], "left")
                .select("country", "year", "month",
                        F.coalesce(F.col("_sales").cast("double"), F.lit(0.0)).alias("total_sales"),
                        F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases")))


def run_country_month_grid(spark: SparkSession, tables: str) -> DataFrame:
    """The country-by-month grid over the purchases of ``tables``."""
    return country_month_grid(read_table(spark, tables, "purchases"))


COUNTRY_MONTH_GRID_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
norm AS (SELECT *, {_CLEAN_COUNTRY_SQL} AS country_norm FROM cur),
kept AS (SELECT * FROM norm WHERE country_norm IS NOT NULL),
countries AS (SELECT DISTINCT country_norm AS country FROM kept),
months AS (
  SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
  FROM (SELECT unnest(generate_series(date_trunc('month', min(sale_date)),
                                      date_trunc('month', max(sale_date)),
                                      INTERVAL 1 MONTH)) AS m FROM kept)),
cells AS (
  SELECT country_norm AS country, CAST(year(sale_date) AS INTEGER) AS year,
         CAST(month(sale_date) AS INTEGER) AS month,
         SUM(CAST(amount AS DECIMAL(18,2))) AS s, COUNT(*) AS n
  FROM kept GROUP BY ALL)
SELECT c.country, m.year, m.month,
       COALESCE(CAST(cells.s AS DOUBLE), 0.0) AS total_sales,
       COALESCE(cells.n, 0) AS purchases
FROM countries c, months m
LEFT JOIN cells ON cells.country = c.country AND cells.year = m.year AND cells.month = m.month
"""


# ---------------------------------------------------------------- approximate distinct

def approx_monthly_customers(purchases: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per stored country and month.

    Uses mergeable HLL sketches (``hll_sketch_agg``): exact while a group's
    customers fit the sketch's coupon list, then about 0.8% relative standard
    error at the default size. Sketches merge map-side, so one shuffle of
    small sketches replaces the exact count's shuffle of (group, customer)
    pairs, and repeated rows never change a sketch.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return (purchases.groupBy("country", F.year("sale_date").alias("year"),
                              F.month("sale_date").alias("month"))
                     .agg(F.hll_sketch_estimate(sketch).alias("approx_customers")))


def run_approx_monthly_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct customers per stored country and month of ``tables``."""
    return approx_monthly_customers(read_table(spark, tables, "purchases"))


# ---------------------------------------------------------------- per customer

def customer_purchase_stats(purchases: DataFrame) -> DataFrame:
    """Largest, smallest, mean and total amount and row count per customer."""
    return group_stats(purchases.where(F.col("customer_id").isNotNull()), "amount", ["customer_id"])


CUSTOMER_PURCHASE_STATS_SQL = """
SELECT customer_id,
       max(amount) AS max_amount, min(amount) AS min_amount,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) / COUNT(amount) AS DOUBLE) AS mean_amount,
       CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount,
       COUNT(*) AS purchases
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def run_customer_purchase_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per-customer purchase statistics over ``tables``."""
    return customer_purchase_stats(read_table(spark, tables, "purchases"))


def min_purchases_to_target(purchases: DataFrame, target: float = 1000) -> DataFrame:
    """Fewest purchases, largest first, whose amounts reach ``target``; -1 if never."""
    with_customer = purchases.where(F.col("customer_id").isNotNull())
    return min_rows_to_target(with_customer, ["customer_id"], "amount", target,
                              name="min_purchases", exact_type=MONEY)


def run_min_purchases_to_target(spark: SparkSession, tables: str, target: float = 1000) -> DataFrame:
    """Fewest purchases per customer to reach ``target`` over ``tables``."""
    return min_purchases_to_target(read_table(spark, tables, "purchases"), target)


MIN_PURCHASES_TO_TARGET_SQL = """
WITH pos AS (
  SELECT customer_id, CAST(amount AS DECIMAL(18,2)) AS v FROM purchases
  WHERE customer_id IS NOT NULL AND amount > 0),
run AS (
  SELECT customer_id,
         SUM(v) OVER (PARTITION BY customer_id ORDER BY v DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY v DESC) AS n
  FROM pos),
hit AS (SELECT customer_id, MIN(n) AS n FROM run WHERE s >= 1000 GROUP BY customer_id)
SELECT c.customer_id, CAST(COALESCE(hit.n, -1) AS INTEGER) AS min_purchases
FROM (SELECT DISTINCT customer_id FROM purchases WHERE customer_id IS NOT NULL) c
LEFT JOIN hit USING (customer_id)
"""


# ---------------------------------------------------------------- spellings

def distinct_countries(purchases: DataFrame) -> DataFrame:
    """Distinct stored country spellings, numbered from 1 in code-point order."""
    spellings = purchases.select("country").where(F.col("country").isNotNull()).distinct()
    numbered = global_row_number(spellings, ["country"], name="position", start=1)
    return numbered.select(F.col("position").cast("int").alias("position"), "country")


def run_distinct_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct stored country spellings of ``tables``, numbered in order."""
    return distinct_countries(read_table(spark, tables, "purchases"))


DISTINCT_COUNTRIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY country) AS INTEGER) AS position, country
FROM (SELECT DISTINCT country FROM purchases WHERE country IS NOT NULL)
"""


# ---------------------------------------------------------------- amount summary

def summarize_columns(columns: DataFrame) -> DataFrame:
    """Min, exact quartiles, mean, max and missing count per ``column_name``.

    ``columns`` holds (column_name, x): the values of several columns stacked,
    so one quantile computation serves them all.
    """
    q = exact_quantiles(columns, "x", [0.25, 0.5, 0.75], by=["column_name"])
    quartiles = q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("probability") == p, F.col("value"))).alias(alias)
        for p, alias in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]])
    present = F.when(~missing("x"), F.col("x"))
    # The mean is the exact (decimal) sum of the two-decimal amounts divided by
    # their count, so it does not depend on summation order.
    basic = columns.groupBy("column_name").agg(
        F.min(present).alias("min"),
        (F.sum(present.cast(MONEY)).cast("double") / F.count(present)).alias("mean"),
        F.max(present).alias("max"),
        F.count_if(missing("x")).alias("missing"))
    return (basic.join(quartiles, "column_name", "left")
                 .select("column_name", F.col("min").cast("double").alias("min"), "q1", "median",
                         F.col("mean").cast("double").alias("mean"), "q3",
                         F.col("max").cast("double").alias("max"), "missing"))


def summarize_amounts(purchases: DataFrame, customer_txns: DataFrame) -> DataFrame:
    """Summary statistics of purchases.amount and customer_txns.amount."""
    names = ["purchases.amount", "customer_txns.amount"]
    stacked = (purchases.select(F.lit(names[0]).alias("column_name"), F.col("amount").alias("x"))
               .unionByName(customer_txns.select(F.lit(names[1]).alias("column_name"), F.col("amount").alias("x"))))
    # Every column gets a row, also when its table has none.
    labels = purchases.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    summary = labels.join(summarize_columns(stacked), "column_name", "left")
    return summary.withColumn("missing", F.coalesce(F.col("missing"), F.lit(0).cast("long")))


def run_summarize_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Amount summaries of the purchases and customer_txns tables of ``tables``."""
    return summarize_amounts(read_table(spark, tables, "purchases"),
                             read_table(spark, tables, "customer_txns"))


SUMMARIZE_AMOUNTS_SQL = """
WITH v AS (
  SELECT 'purchases.amount' AS column_name, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS x FROM purchases
  UNION ALL
  SELECT 'customer_txns.amount', CASE WHEN isnan(amount) THEN NULL ELSE amount END FROM customer_txns)
SELECT column_name, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       CAST(SUM(CAST(x AS DECIMAL(18,2))) AS DOUBLE) / COUNT(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       COUNT(*) - COUNT(x) AS missing
FROM v GROUP BY column_name
"""


# ---------------------------------------------------------------- load delays

def late_loaded_sales(purchases: DataFrame, late_days: int = 2) -> DataFrame:
    """Per normalized country and sale month: rows, rows loaded ``late_days`` or more days late, delays.

    Every stored row counts (each load is a delivery). The delay is the
    number of calendar days from sale_date to the UTC date of loaded_at.
    """
    norm = normalize_country(purchases, "country", "country_norm")
    delay = F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    return (norm.groupBy(F.col("country_norm").alias("country"), F.year("sale_date").alias("year"),
                         F.month("sale_date").alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(delay >= late_days).alias("late_rows"),
                     F.max(delay).cast("int").alias("max_delay_days"),
                     F.avg(delay).alias("mean_delay_days")))


def run_late_loaded_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Load delays per normalized country and month over ``tables``."""
    return late_loaded_sales(read_table(spark, tables, "purchases"))


LATE_LOADED_SALES_SQL = f"""
WITH d AS (SELECT {_CLEAN_COUNTRY_SQL} AS country, sale_date,
                  CAST(CAST(loaded_at AS DATE) - sale_date AS INTEGER) AS delay FROM purchases)
SELECT country, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay >= 2) AS late_rows,
       MAX(delay) AS max_delay_days, AVG(delay) AS mean_delay_days
FROM d GROUP BY ALL
"""
