"""Basket jobs against DuckDB answers, plus list and measure edge cases."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.arrays import clean_sequence, pick_element, rotate_right
from tessera.plans import baskets
from tests.compare import assert_same_rows

ORACLE_CASES = [
    (baskets.run_price_baskets, baskets.PRICE_BASKETS_SQL),
    (baskets.run_match_basket_items_exact, baskets.MATCH_BASKET_ITEMS_EXACT_SQL),
    (baskets.run_quantity_by_product, baskets.QUANTITY_BY_PRODUCT_SQL),
    (baskets.run_count_even_quantities, baskets.COUNT_EVEN_QUANTITIES_SQL),
    (baskets.run_filter_quantity_multiples, baskets.FILTER_QUANTITY_MULTIPLES_SQL),
    (baskets.run_basket_line_measures, baskets.BASKET_LINE_MEASURES_SQL),
    (baskets.run_clean_basket_item_lists, baskets.CLEAN_BASKET_ITEM_LISTS_SQL),
    (baskets.run_reorder_basket_lists, baskets.REORDER_BASKET_LISTS_SQL),
    (baskets.run_pick_basket_item, baskets.PICK_BASKET_ITEM_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_oracle(spark, tables, odd_tables, job, sql):
    for folder in (tables, odd_tables):
        assert_same_rows(job(spark, folder), folder, sql)


def test_rotation_and_picking(spark):
    df = spark.createDataFrame([([1, 2, 3, 4],), ([],), ([44, 55, 66],)], "a array<int>")
    rot = [r[0] for r in df.select(rotate_right("a", 1)).collect()]
    assert rot == [[4, 1, 2, 3], [], [66, 44, 55]]
    back = [r[0] for r in df.select(rotate_right("a", -1)).collect()]
    assert back[0] == [2, 3, 4, 1]
    two = [r[0] for r in df.select(rotate_right("a", 2)).collect()]
    assert two[0] == [3, 4, 1, 2]
    picks = []
    for i in (0, -1, 3, -4):
        in_range, item = pick_element("a", i)
        picks.append(df.select(in_range, item).collect()[2])
    assert [tuple(p) for p in picks] == [(True, 44), (True, 66), (False, None), (False, None)]


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([(["B", None, "a", "b", "A "],)], "a array<string>")
    once = df.select(clean_sequence("a").alias("a"))
    assert once.collect()[0][0] == ["b", "a", "a "]
    assert once.select(clean_sequence("a")).collect()[0][0] == ["b", "a", "a "]


def test_measures_small_case(spark):
    df = spark.createDataFrame([(1, 1, 3, 0), (1, 2, 2675, 1000), (1, 3, 50, 4)], "basket_id long, line_no int, p long, q int")
    rows = {r["line_no"]: r for r in baskets.derive_measures(df, "p", "q").collect()}
    assert (rows[1]["plus"], rows[1]["minus"], rows[1]["times"], rows[1]["ratio"]) == (3, 3, 0, None)
    assert rows[2]["ratio_round"] == decimal.Decimal("2.68")
    assert rows[3]["ratio_floor"] == 12 and rows[3]["q_squared"] == 16
