"""Exact and approximate quantiles that gather a group only when it is proven small.

Spark's exact ``percentile`` keeps every value of a group in one aggregation
buffer, which fails when one group is a large share of the data. It is used
here only after a count has shown every group to be small. Larger groups are
handled by *selecting ranks*: an approximate sketch brackets the wanted rank,
exact counts verify the bracket, and the bracket is narrowed until it holds
few enough distinct values to rank them exactly with a distributed count per
value (a value repeated across a third of all rows counts once). Only small
per-target tables travel between rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import checked_broadcast
from tessera.session import reliable_checkpoint

# Values a group (or a rank bracket) may hold before it is ranked in one task.
RESOLVE_LIMIT = 1_000_000
# Grid of the sketch used to narrow a bracket, and the sketch's accuracy.
GRID = 1000
ACCURACY = 10_000
MAX_ROUNDS = 6


def missing(c: str | Column) -> Column:
    """True where a double value is NULL or NaN; both mean missing."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def _present(df: DataFrame, col: str, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    keys = list(by) if by else ["_g"]
    base = df if by else df.withColumn("_g", F.lit(0))
    data = base.where(~missing(col)).select(*keys, F.col(col).cast("double").alias("_x"))
    return data, keys


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL keys match each other (a NULL group is a group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys]
    return left.join(r, cond).drop(*[f"_r_{c}" for c in keys])


def select_ranks(data: DataFrame, keys: list[str], targets: DataFrame,
                 resolve_limit: int = RESOLVE_LIMIT) -> DataFrame:
    """Value of rank ``_k`` (1-based, ascending) per row of ``targets``.

    ``data`` holds ``keys`` and the value ``_x`` (no missing values);
    ``targets`` holds ``keys``, ``_k`` and ``_n`` (the group's value count).
    Returns ``keys``, ``_k`` and ``_value``.
    """
    # Per target: the bracket [_lo, _hi], the rows below it, its rows and (once
    # measured) its distinct values.
    state = targets.select(*keys, "_k", F.lit(None).cast("double").alias("_lo"),
                           F.lit(None).cast("double").alias("_hi"),
                           F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_m"),
                           F.lit(None).cast("long").alias("_dv"))
    too_big = (F.col("_m") > resolve_limit) & (F.col("_dv").isNull() | (F.col("_dv") > resolve_limit))

    def in_bracket(joined: DataFrame) -> DataFrame:
        lo_ok = F.col("_lo").isNull() | (F.col("_x") >= F.col("_lo"))
        hi_ok = F.col("_hi").isNull() | (F.col("_x") <= F.col("_hi"))
        return joined.where(lo_ok & hi_ok)

    # Targets close together, as the two middle ranks, share a bracket, so each row is read once for both.
    span = [*keys, "_lo", "_hi"]
    grid = [i / GRID for i in range(GRID + 1)]
    for step in range(MAX_ROUNDS):
        if state.where(too_big).isEmpty():
            break
        # The first scan narrows smaller groups too: it reads them anyway, and few of their values are left to rank.
        narrowed = too_big if step else too_big | (F.col("_m") > ACCURACY)
        big = state.where(narrowed)
        joined = in_bracket(_join(data, checked_broadcast(big.select(*span).distinct()), keys))
        sketch = joined.groupBy(*span).agg(
            F.percentile_approx("_x", F.array(*[F.lit(g) for g in grid]), ACCURACY).alias("_grid"))
        pos = (F.col("_k") - F.col("_below")) / F.col("_m") * GRID
        lo_i = F.greatest(F.floor(pos) - 2, F.lit(0)).cast("int")
        hi_i = F.least(F.floor(pos) + 3, F.lit(GRID)).cast("int")
        proposal = (_join(big, sketch, span)
                       .select(*keys, "_k", "_below", "_m", "_lo", "_hi", "_dv",
                               F.get("_grid", lo_i).alias("_nlo"), F.get("_grid", hi_i).alias("_nhi")))
        proposal = checked_broadcast(proposal)
        proposed = [*keys, "_nlo", "_nhi"]
        counted = (_join(data, checked_broadcast(proposal.select(*proposed).distinct()), keys)
                       .where(F.col("_x") <= F.col("_nhi"))
                       .groupBy(*proposed)
                       .agg(F.count_if(F.col("_x") < F.col("_nlo")).alias("_lt"),
                            F.count_if(F.col("_x") >= F.col("_nlo")).alias("_in"),
                            F.approx_count_distinct(F.when(F.col("_x") >= F.col("_nlo"), F.col("_x")),
                                                    0.05).alias("_ndv")))
        checked = _join(proposal, counted, proposed)
        # A proposal is kept when it truly contains the rank; its distinct count
        # then decides whether it is small enough to rank directly.
        ok = (F.col("_lt") < F.col("_k")) & (F.col("_k") <= F.col("_lt") + F.col("_in"))
        refined = checked.select(
            *keys, "_k",
            F.when(ok, F.col("_nlo")).otherwise(F.col("_lo")).alias("_lo"),
            F.when(ok, F.col("_nhi")).otherwise(F.col("_hi")).alias("_hi"),
            F.when(ok, F.col("_lt")).otherwise(F.col("_below")).alias("_below"),
            F.when(ok, F.col("_in")).otherwise(F.col("_m")).alias("_m"),
            F.when(ok, F.col("_ndv")).otherwise(F.col("_dv")).alias("_dv"))
        small = state.where(~narrowed)
        state = reliable_checkpoint(small.unionByName(refined))

    brackets = checked_broadcast(state.select(*span, "_below").distinct())
    per_value = (in_bracket(_join(data, brackets, keys))
                 .groupBy(*span, "_below", "_x").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*span).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.select(*span, "_x", (F.col("_below") + F.sum("_c").over(w)).alias("_cum"))
    return (_join(ranked, checked_broadcast(state.select(*span, "_k")), span)
                  .where(F.col("_cum") >= F.col("_k"))
                  .groupBy(*keys, "_k").agg(F.min("_x").alias("_value")))


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    by: Sequence[str] = (), resolve_limit: int = RESOLVE_LIMIT) -> DataFrame:
    """Exact p-quantiles of ``col`` per group, NULL and NaN skipped.

    With the n values sorted as x1..xn, the p-quantile lies at position
    1 + (n - 1) p, interpolated linearly between neighbours. Returns ``by``,
    ``probability``, ``value`` and ``n``; groups without values are absent.

    The largest group's value count is checked first. When every group is
    within ``resolve_limit`` values, Spark's exact ``percentile`` runs (its
    per-group buffer is then bounded); otherwise ranks are selected by
    bracketing (``select_ranks``), which never gathers a group.
    """
    data, keys = _present(df, col, by)
    # One row per group, reused by every later step.
    counts = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).cache()
    largest = counts.agg(F.max("_n")).collect()[0][0] or 0
    if largest <= resolve_limit:
        qs = data.groupBy(*keys).agg(
            F.percentile("_x", F.array(*[F.lit(float(p)) for p in probs])).alias("_q"))
        exploded = _join(qs, counts, keys).select(*keys, "_n", F.posexplode("_q").alias("_i", "value"))
        prob = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)
        result = exploded.select(*keys, prob.alias("probability"), "value", F.col("_n").alias("n"))
        return result if by else result.drop("_g")
    p_rows = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("probability")
    per_prob = counts.select(*keys, "_n", p_rows)
    pos = F.lit(1.0) + (F.col("_n") - 1) * F.col("probability")
    per_prob = per_prob.select(*keys, "_n", "probability",
                               F.floor(pos).cast("long").alias("_k_lo"),
                               F.ceil(pos).cast("long").alias("_k_hi"),
                               (pos - F.floor(pos)).alias("_frac"))
    targets = (per_prob.select(*keys, "_n", F.explode(F.array_distinct(F.array("_k_lo", "_k_hi"))).alias("_k"))
                       .distinct())
    # Stored, as both neighbours of each position are looked up in it.
    values = reliable_checkpoint(select_ranks(data, keys, targets, resolve_limit))
    lo = values.withColumnRenamed("_k", "_k_lo").withColumnRenamed("_value", "_v_lo")
    hi = values.withColumnRenamed("_k", "_k_hi").withColumnRenamed("_value", "_v_hi")
    out = (_join(_join(per_prob, lo, [*keys, "_k_lo"]), hi, [*keys, "_k_hi"])
                   .select(*keys, "probability", "_n", "_frac", "_v_lo", "_v_hi"))
    value = F.when(F.col("_frac") == 0, F.col("_v_lo")).otherwise(
        F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * F.col("_frac"))
    result = out.select(*keys, "probability", value.alias("value"), F.col("_n").alias("n"))
    return result if by else result.drop("_g")


def exact_median(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Median per group (midpoint of the two middle values for even counts)."""
    return exact_quantiles(df, col, [0.5], by).drop("probability").withColumnRenamed("value", "median")


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                     by: Sequence[str] = (), accuracy: int = ACCURACY) -> DataFrame:
    """Estimated quantiles from Spark's mergeable sketch; every value occurs in the data.

    The rank error is at most n / ``accuracy``. Returns ``by``,
    ``probability`` and ``value``.
    """
    data, keys = _present(df, col, by)
    sketch = data.groupBy(*keys).agg(
        F.percentile_approx("_x", F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_q"))
    exploded = sketch.select(*keys, F.posexplode("_q").alias("_i", "value"))
    prob = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)
    result = exploded.select(*keys, prob.alias("probability"), "value")
    return result if by else result.drop("_g")


def needed_rounds(n: int) -> int:
    """Narrowing rounds needed for ``n`` rows (for sizing and documentation)."""
    if n <= RESOLVE_LIMIT:
        return 0
    return math.ceil(math.log(n / RESOLVE_LIMIT) / math.log(GRID / 4))
