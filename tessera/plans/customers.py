"""Customer membership across the sales feed and the transactions table.

Each side is first reduced to its distinct customers (a map-side aggregate
that collapses a hot customer), so the set operations shuffle one row per
customer and side, never the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import read_table


def distinct_customers(df: DataFrame, col: str = "customer_id") -> DataFrame:
    """Distinct non-null customer ids of one table."""
    return df.select(F.col(col).alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()


def common_rows(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Set intersection of two distinct tables on ``on``."""
    return a.join(b, on, "left_semi")


def only_in_first(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
    """Set difference: rows of distinct ``a`` without a match in ``b``."""
    return a.join(b, on, "left_anti")


def symmetric_difference(a: DataFrame, b: DataFrame, on: list[str],
                         a_name: str, b_name: str) -> DataFrame:
    """Rows in exactly one of two distinct tables, tagged with that table's name."""
    tagged = (a.select(*on, F.lit(a_name).alias("source"))
               .unionByName(b.select(*on, F.lit(b_name).alias("source"))))
    return (tagged.groupBy(*on).agg(F.count(F.lit(1)).alias("_sides"), F.min("source").alias("source"))
                  .where(F.col("_sides") == 1).drop("_sides"))


def _sides(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return (distinct_customers(read_table(spark, tables, "purchases")),
            distinct_customers(read_table(spark, tables, "customer_txns")))


def run_common_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Customers present in both the sales feed and customer_txns."""
    a, b = _sides(spark, tables)
    return common_rows(a, b, ["customer_id"])


def run_customers_only_in_purchases(spark: SparkSession, tables: str) -> DataFrame:
    """Customers of the sales feed that never appear in customer_txns."""
    a, b = _sides(spark, tables)
    return only_in_first(a, b, ["customer_id"])


def run_customers_in_one_source(spark: SparkSession, tables: str) -> DataFrame:
    """Customers present in exactly one of the two tables, with that table's name."""
    a, b = _sides(spark, tables)
    return symmetric_difference(a, b, ["customer_id"], "purchases", "customer_txns")


COMMON_CUSTOMERS_SQL = """
SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL
INTERSECT
SELECT customer_id FROM customer_txns WHERE customer_id IS NOT NULL
"""

CUSTOMERS_ONLY_IN_PURCHASES_SQL = """
SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL
EXCEPT
SELECT customer_id FROM customer_txns WHERE customer_id IS NOT NULL
"""

CUSTOMERS_IN_ONE_SOURCE_SQL = """
(SELECT customer_id, 'purchases' AS source FROM (
   SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL
   EXCEPT SELECT customer_id FROM customer_txns WHERE customer_id IS NOT NULL))
UNION ALL
(SELECT customer_id, 'customer_txns' FROM (
   SELECT customer_id FROM customer_txns WHERE customer_id IS NOT NULL
   EXCEPT SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL))
"""
