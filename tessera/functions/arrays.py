"""Array and map expressions: ordered lists per key, cleaning, reordering, lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_list(order: str | Column, value: str | Column) -> Column:
    """Aggregate: the group's values in ``order`` order, NULL values kept.

    Collects (order, value) pairs, sorts them by order, and keeps the values.
    """
    pairs = F.sort_array(F.collect_list(F.struct(_c(order).alias("o"), _c(value).alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def collect_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
                   name: str) -> DataFrame:
    """One row per key with the list of ``value`` in ``order`` order."""
    order_col = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    return df.groupBy(*key).agg(ordered_list(order_col, value).alias(name))


def clean_sequence(items: str | Column, lower: bool = True) -> Column:
    """Lower-case, drop NULL elements and repeats (first occurrence kept)."""
    a = _c(items)
    if lower:
        a = F.transform(a, lambda x: F.lower(x))
    return F.array_distinct(F.filter(a, lambda x: x.isNotNull()))


def rotate_right(items: str | Column, n: int) -> Column:
    """Move the element at index i to index (i + n) mod length; [] stays []."""
    a = _c(items)
    return F.transform(a, lambda x, i: F.get(a, F.pmod(i - F.lit(n), F.size(a))))


def normalized_index(items: str | Column, index: int | Column) -> Column:
    """Index from 0, negative values counted from the end."""
    a = _c(items)
    i = F.lit(index) if isinstance(index, int) else index
    return F.when(i < 0, F.size(a) + i).otherwise(i)


def pick_element(items: str | Column, index: int | Column) -> tuple[Column, Column]:
    """(in_range, element) for a 0-based index, negatives from the end; never an error."""
    a = _c(items)
    i = normalized_index(a, index)
    in_range = (i >= 0) & (i < F.size(a))
    return in_range, F.when(in_range, F.get(a, i))


def matrix_shape(matrix: str | Column) -> tuple[Column, Column]:
    """(rows, columns) of a matrix stored as an array of equal-length arrays."""
    m = _c(matrix)
    return F.size(m), F.when(F.size(m) > 0, F.size(F.get(m, 0))).otherwise(F.lit(0))


def locate_in_rows(matrix: str | Column, value) -> Column:
    """Per matrix row, the 1-based position of the first element equal to ``value`` (0 if none)."""
    return F.transform(_c(matrix), lambda row: F.array_position(row, F.lit(value)))


def to_map(key: str | Column, value: str | Column) -> Column:
    """Aggregate: a map from each key to its value (keys must be distinct per group)."""
    return F.map_from_entries(F.collect_list(F.struct(_c(key).alias("k"), _c(value).alias("v"))))


def from_map(df: DataFrame, col: str, key: str = "key", value: str = "value") -> DataFrame:
    """One row per map entry."""
    return df.select(*[c for c in df.columns if c != col], F.explode(col).alias(key, value))
