"""Feature preparation: group-median imputation, clamping, rare-level grouping, one-hot flags.

Statistics are computed once as a small table (``fit_features``) and applied
with joins (``apply_features``), so later batches can be prepared with the
statistics of an earlier fit, and nothing is captured in Python closures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import top_k_frequent
from tessera.operators.joins import lookup
from tessera.operators.quantiles import exact_median, exact_quantiles, missing

OTHER = "OTHER"
STATS_SCHEMA = "param string, level string, number double, position int"


def nan_to_null(c: str) -> Column:
    """The double column with NaN turned into NULL (both mean missing)."""
    return F.when(missing(c), F.lit(None).cast("double")).otherwise(F.col(c))


def group_medians(df: DataFrame, col: str, by: str) -> DataFrame:
    """Median of the non-missing values of ``col`` per non-null ``by``."""
    keyed = df.where(F.col(by).isNotNull())
    return exact_median(keyed, col, [by]).select(by, "median")


def impute_group_median(df: DataFrame, col: str, by: str, medians: DataFrame | None = None) -> DataFrame:
    """Fill missing ``col`` values with their group's median.

    A value stays missing when its group key is NULL or the group has no
    value. ``medians`` (``by``, ``median``) may come from an earlier fit.
    """
    medians = medians if medians is not None else group_medians(df, col, by)
    cleaned = df.withColumn(col, nan_to_null(col))
    joined = lookup(cleaned, medians.withColumnRenamed("median", "_median"), by, "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_median"))).drop("_median")


def clamp(col: str, low: Column, high: Column) -> Column:
    """Clamp into [low, high]; NULL stays NULL (``greatest`` would turn it into a bound)."""
    c = F.col(col)
    return (F.when(c.isNull(), c)
             .when(c < low, low)
             .when(c > high, high)
             .otherwise(c))


def quantile_bounds(df: DataFrame, col: str, lower: float, upper: float) -> tuple[float | None, float | None]:
    """The exact ``lower`` and ``upper`` quantiles of ``col`` as two numbers."""
    q = exact_quantiles(df, col, [lower, upper]).collect()
    found = {r["probability"]: r["value"] for r in q}
    return found.get(float(lower)), found.get(float(upper))


def winsorize(df: DataFrame, col: str, lower: float = 0.01, upper: float = 0.99,
              bounds: tuple[float | None, float | None] | None = None) -> DataFrame:
    """Clamp ``col`` to its exact ``lower`` and ``upper`` quantiles; no row is removed.

    The two bounds are computed with a distributed rank selection and applied
    as literals, so the clamp runs inside generated code.
    """
    lo, hi = bounds if bounds is not None else quantile_bounds(df, col, lower, upper)
    if lo is None or hi is None:
        return df
    return df.withColumn(col, clamp(col, F.lit(lo), F.lit(hi)))


def collapse_rare(df: DataFrame, col: str, k: int = 10, other: str = OTHER,
                  out: str | None = None, top: Sequence[str] | None = None) -> DataFrame:
    """Add ``<col>_grouped``: the value when among the ``k`` most frequent, else ``other``.

    Ties in frequency are broken by value ascending. A NULL value is grouped
    as ``other``. The kept levels (at most ``k``) are applied as a literal set.
    """
    out = out or f"{col}_grouped"
    if top is None:
        top = [r[col] for r in top_k_frequent(df, col, k).select(col).collect()]
    kept = F.col(col).isin(list(top)) if top else F.lit(False)
    return df.withColumn(out, F.when(kept, F.col(col)).otherwise(F.lit(other)))


def one_hot(df: DataFrame, col: str, prefix: str, levels: Sequence[str] | None = None) -> DataFrame:
    """One boolean column ``<prefix>_<level>`` per level, in sorted level order.

    Levels default to the distinct non-null values, of which there must be few
    enough to be columns of a table. Exactly one flag is true for a row whose
    value is a level; none is dropped. Column names don't tell upper from
    lower case, so a name that is taken gets a number: ``_2``, ``_3`` and so on.
    """
    if levels is None:
        levels = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())
    taken, flags = {c.lower() for c in df.columns}, []
    for level in levels:
        name = plain = f"{prefix}_{level}"
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{plain}_{number}"
        taken.add(name.lower())
        flags.append(F.col(col).eqNullSafe(F.lit(level)).alias(name))
    return df.select("*", *flags)


def fit_features(df: DataFrame, value: str, group: str, category: str, k: int = 10,
                 lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """The statistics feature preparation relies on, as one small table.

    Rows: ``median`` per group level; ``p1`` and ``p99`` (the clamping bounds,
    over values after imputation); ``top_region`` per kept category level with
    its count and rank. Columns: param, level, number, position.
    """
    # The medians are a small table reused by every pass over the imputed values.
    medians = group_medians(df, value, group).cache()
    imputed = impute_group_median(df, value, group, medians)
    bounds = exact_quantiles(imputed, value, [lower, upper])
    top = top_k_frequent(df, category, k, count_name="_count", rank_name="_rank")
    return (medians.select(F.lit("median").alias("param"), F.col(group).alias("level"),
                           F.col("median").alias("number"), F.lit(None).cast("int").alias("position"))
            .unionByName(bounds.select(
                F.when(F.col("probability") == lower, F.lit("p1")).otherwise(F.lit("p99")).alias("param"),
                F.lit(None).cast("string").alias("level"), F.col("value").alias("number"),
                F.lit(None).cast("int").alias("position")))
            .unionByName(top.select(F.lit("top_region").alias("param"), F.col(category).alias("level"),
                                    F.col("_count").cast("double").alias("number"),
                                    F.col("_rank").alias("position"))))


def apply_features(df: DataFrame, stats: DataFrame, value: str, group: str, category: str,
                   other: str = OTHER) -> DataFrame:
    """Impute, clamp and group with the statistics of ``fit_features``."""
    medians = stats.where(F.col("param") == "median").select(F.col("level").alias(group),
                                                             F.col("number").alias("median"))
    imputed = impute_group_median(df, value, group, medians)
    small = {(r["param"], r["position"]): (r["level"], r["number"])
             for r in stats.where(F.col("param") != "median").collect()}
    lo = small.get(("p1", None), (None, None))[1]
    hi = small.get(("p99", None), (None, None))[1]
    clamped = winsorize(imputed, value, bounds=(lo, hi))
    top = [level for (param, _), (level, _) in sorted(small.items(), key=lambda kv: kv[0][1] or 0)
           if param == "top_region"]
    return collapse_rare(clamped, category, other=other, top=top)
