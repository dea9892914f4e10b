"""Shopping-basket jobs: pricing against the catalogue, item matching, line
measures and per-basket item lists.

The catalogue is a small lookup table; it is broadcast only after its row
count has been checked (``checked_broadcast``), otherwise joined with a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import clean_sequence, collect_by_key, pick_element, rotate_right
from tessera.operators.aggregates import count_matching
from tessera.operators.joins import checked_broadcast
from tessera.sources.files import read_table


def _tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "basket_lines"), read_table(spark, tables, "price_list")


def priced_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Basket lines with the catalogue price of their lower-cased item (NULL if unknown)."""
    cat = catalog.select(F.col("product").alias("_product"), F.col("price"))
    return lines.join(checked_broadcast(cat), F.lower(F.col("item")) == F.col("_product"), "left")


def price_baskets(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per basket: total price times quantity, units, known and unknown line counts."""
    priced = priced_lines(lines, catalog)
    known = F.col("_product").isNotNull()
    return priced.groupBy("basket_id").agg(
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(known, F.col("quantity"))), F.lit(0)).cast("long").alias("units"),
        F.count_if(known).alias("known_lines"),
        F.count_if(~known).alias("unknown_lines"))


def run_price_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Basket prices from the basket_lines and price_list tables of ``tables``."""
    return price_baskets(*_tables(spark, tables))


PRICE_BASKETS_SQL = """
SELECT b.basket_id,
       CAST(COALESCE(SUM(p.price * b.quantity), 0) AS BIGINT) AS total,
       CAST(COALESCE(SUM(CASE WHEN p.product IS NOT NULL THEN b.quantity END), 0) AS BIGINT) AS units,
       COUNT(p.product) AS known_lines,
       COUNT(*) - COUNT(p.product) AS unknown_lines
FROM basket_lines b LEFT JOIN price_list p ON lower(b.item) = p.product
GROUP BY b.basket_id
"""


def match_keys(df: DataFrame, lookup: DataFrame, on: str, lookup_col: str,
               name: str = "found") -> DataFrame:
    """Distinct non-null values of ``on`` with whether ``lookup`` holds them exactly."""
    values = df.select(on).where(F.col(on).isNotNull()).distinct()
    keys = lookup.select(F.col(lookup_col).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = values.join(checked_broadcast(keys), F.col(on) == F.col("_k"), "left")
    return joined.select(on, F.coalesce(F.col("_hit"), F.lit(False)).alias(name))


def run_match_basket_items_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact catalogue matches of the distinct basket items of ``tables``."""
    lines, catalog = _tables(spark, tables)
    return match_keys(lines, catalog, "item", "product")


MATCH_BASKET_ITEMS_EXACT_SQL = """
SELECT item, item IN (SELECT product FROM price_list) AS found
FROM (SELECT DISTINCT item FROM basket_lines WHERE item IS NOT NULL)
"""


def quantity_by_product(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Total quantity per catalogue product (0 when no line matches)."""
    per_item = (lines.where(F.col("item").isNotNull())
                     .groupBy(F.lower("item").alias("product"))
                     .agg(F.sum("quantity").alias("_units")))
    return (catalog.select("product")
                   .join(per_item, "product", "left")
                   .select("product", F.coalesce(F.col("_units"), F.lit(0)).cast("long").alias("units")))


def run_quantity_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Units per catalogue product from the tables in ``tables``."""
    return quantity_by_product(*_tables(spark, tables))


QUANTITY_BY_PRODUCT_SQL = """
SELECT p.product, CAST(COALESCE(SUM(b.quantity), 0) AS BIGINT) AS units
FROM price_list p LEFT JOIN basket_lines b ON lower(b.item) = p.product
GROUP BY p.product
"""


def count_even_quantities(lines: DataFrame) -> DataFrame:
    """Per basket: line count and count of lines with an even quantity (zero included)."""
    return count_matching(lines, F.pmod(F.col("quantity"), F.lit(2)) == 0, ["basket_id"],
                          total_name="lines", match_name="even_lines")


def run_count_even_quantities(spark: SparkSession, tables: str) -> DataFrame:
    """Line and even-quantity counts per basket of ``tables``."""
    return count_even_quantities(read_table(spark, tables, "basket_lines"))


COUNT_EVEN_QUANTITIES_SQL = """
SELECT basket_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE quantity % 2 = 0) AS even_lines
FROM basket_lines GROUP BY basket_id
"""


def filter_quantity_multiples(lines: DataFrame, divisor: int = 3, below: int = 100) -> DataFrame:
    """Lines whose quantity is a multiple of ``divisor`` (non-negative remainder) and below ``below``."""
    q = F.col("quantity")
    return lines.where((F.pmod(q, F.lit(divisor)) == 0) & (q < below))


def run_filter_quantity_multiples(spark: SparkSession, tables: str) -> DataFrame:
    """Basket lines whose quantity is a multiple of 3 below 100."""
    return filter_quantity_multiples(read_table(spark, tables, "basket_lines"))


FILTER_QUANTITY_MULTIPLES_SQL = """
SELECT basket_id, line_no, item, quantity FROM basket_lines
WHERE ((quantity % 3) + 3) % 3 = 0 AND quantity < 100
"""


def derive_measures(df: DataFrame, p: str, q: str) -> DataFrame:
    """Sum, difference, product, zero-safe ratio, maximum, square, floor and rounding of two columns.

    The ratio's floor and rounding are taken on the exact decimal quotient;
    rounding is half away from zero. A zero divisor gives NULL, not an error.
    """
    pc, qc = F.col(p).cast("long"), F.col(q).cast("long")
    exact = F.try_divide(pc.cast("decimal(20,0)"), qc.cast("decimal(20,0)"))
    return df.select(
        "*",
        (pc + qc).alias("plus"), (pc - qc).alias("minus"), (pc * qc).alias("times"),
        F.try_divide(pc.cast("double"), qc.cast("double")).alias("ratio"),
        F.greatest(pc, qc).alias("larger"),
        (qc * qc).alias("q_squared"),
        F.floor(exact).cast("long").alias("ratio_floor"),
        F.round(exact, 2).cast("decimal(20,2)").alias("ratio_round"))


def basket_line_measures(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Derived price and quantity measures of every known basket line."""
    known = priced_lines(lines, catalog).where(F.col("_product").isNotNull())
    measured = derive_measures(known, "price", "quantity")
    return measured.select("basket_id", "line_no", "plus", "minus", "times", "ratio", "larger",
                           "q_squared", "ratio_floor", "ratio_round")


def run_basket_line_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Line measures over the basket tables of ``tables``."""
    return basket_line_measures(*_tables(spark, tables))


BASKET_LINE_MEASURES_SQL = """
SELECT b.basket_id, b.line_no,
       p.price + b.quantity AS plus, p.price - b.quantity AS minus, p.price * b.quantity AS times,
       CASE WHEN b.quantity = 0 THEN NULL ELSE p.price / b.quantity END AS ratio,
       greatest(p.price, b.quantity) AS larger,
       CAST(b.quantity AS BIGINT) * b.quantity AS q_squared,
       CASE WHEN b.quantity = 0 THEN NULL ELSE CAST(floor(CAST(p.price AS DECIMAL(38,10)) / b.quantity) AS BIGINT) END AS ratio_floor,
       CASE WHEN b.quantity = 0 THEN NULL ELSE CAST(round(CAST(p.price AS DECIMAL(38,10)) / b.quantity, 2) AS DECIMAL(20,2)) END AS ratio_round
FROM basket_lines b JOIN price_list p ON lower(b.item) = p.product
"""


def basket_items(lines: DataFrame) -> DataFrame:
    """Per basket, its items in line_no order, NULL items kept."""
    return collect_by_key(lines, ["basket_id"], ["line_no"], "item", "items")


def run_clean_basket_item_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Per basket: items lower-cased, without NULLs and repeats, first occurrence kept."""
    items = basket_items(read_table(spark, tables, "basket_lines"))
    return items.select("basket_id", clean_sequence("items").alias("items"))


CLEAN_BASKET_ITEM_LISTS_SQL = """
WITH x AS (SELECT basket_id, line_no, lower(item) AS v FROM basket_lines),
f AS (SELECT basket_id, v, min(line_no) AS first_line FROM x WHERE v IS NOT NULL GROUP BY basket_id, v)
SELECT b.basket_id,
       COALESCE(list(f.v ORDER BY f.first_line) FILTER (WHERE f.v IS NOT NULL), CAST([] AS VARCHAR[])) AS items
FROM (SELECT DISTINCT basket_id FROM basket_lines) b LEFT JOIN f USING (basket_id)
GROUP BY b.basket_id
"""


def run_reorder_basket_lists(spark: SparkSession, tables: str, n: int = 2) -> DataFrame:
    """Per basket: its item list reversed, and rotated right by ``n`` with wrap-around."""
    items = basket_items(read_table(spark, tables, "basket_lines"))
    return items.select("basket_id", F.reverse("items").alias("reversed"),
                        rotate_right("items", n).alias("rotated"))


REORDER_BASKET_LISTS_SQL = """
WITH l AS (SELECT basket_id, list(item ORDER BY line_no) AS a FROM basket_lines GROUP BY basket_id)
SELECT basket_id, list_reverse(a) AS reversed,
       list_transform(generate_series(0, len(a) - 1), lambda j: a[((j - 2) % len(a) + len(a)) % len(a) + 1]) AS rotated
FROM l
"""


def run_pick_basket_item(spark: SparkSession, tables: str, index: int = -1) -> DataFrame:
    """Per basket: whether the position exists and the item there (negatives from the end)."""
    items = basket_items(read_table(spark, tables, "basket_lines"))
    in_range, item = pick_element("items", index)
    return items.select("basket_id", in_range.alias("in_range"), item.alias("item"))


PICK_BASKET_ITEM_SQL = """
WITH l AS (SELECT basket_id, list(item ORDER BY line_no) AS a FROM basket_lines GROUP BY basket_id)
SELECT basket_id, len(a) >= 1 AS in_range, CASE WHEN len(a) >= 1 THEN a[len(a)] END AS item FROM l
"""
