"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, which breaks once a group (one transaction type, or a whole
batch) holds billions of amounts.  ``exact_quantiles`` counts instead:

1. count each group's rows by coarse bucket of the value; running totals show
   which buckets hold the wanted ranks;
2. count the exact values inside those buckets only, and interpolate linearly
   between the values at floor(p*(n-1)) and ceil(p*(n-1)).

Both passes combine before their shuffle, so neither a frequent value nor a
large group reaches one task as rows.  Decimal inputs give exact decimal
quantiles, so fences and bin edges compare exactly with amounts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amlwatch.functions.materialize import held_if_small

# Buckets per factor e in the value: each spans about 0.4% of it.
BUCKETS_PER_E = 256


def quantile_col(i: int) -> str:
    return f"q{i}"


def _bucket(value: str) -> Column:
    """A whole number that never falls as the (finite) value grows."""
    v = F.col(value).cast("double")
    return F.floor(F.signum(v) * F.log1p(F.abs(v)) * BUCKETS_PER_E)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group.

    Null values are ignored; null group values form a group of their own.
    Returns one row per group that has values (exactly one row when there are
    no group columns, with null quantiles if there are no values), holding the
    group columns, ``n`` (non-null values) and ``q0..q{k-1}`` in the order of
    ``probs``.  The work runs when the function is called.  The quantile of
    ``p`` is the value at position ``p*(n-1)`` counted from 0, interpolating
    between neighbours, as in NumPy's default.
    """
    groups = list(group_cols)
    places = [F.lit(Decimal(repr(float(p)))).cast("decimal(20,10)") * (F.col("n") - 1) for p in probs]
    ranks = [(F.floor(place).cast("long"), F.ceil(place).cast("long")) for place in places]

    def here(rank: Column) -> Column:
        """Whether a row of counts ending at rank ``_end`` covers ``rank``."""
        return (rank >= F.col("_end") - F.col("_rows")) & (rank < F.col("_end"))

    rows = df.select(*groups, F.col(value).alias("_v"), _bucket(value).alias("_bucket")).where(F.col("_v").isNotNull())
    buckets = (
        rows.groupBy(*groups, "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_end", F.sum("_rows").over(Window.partitionBy(*groups).orderBy("_bucket")))
        .withColumn("n", F.sum("_rows").over(Window.partitionBy(*groups)))
    )
    wanted = held_if_small(
        buckets.where(reduce(or_, [here(rank) for pair in ranks for rank in pair])).select(
            *[F.col(g).alias(f"_w_{g}") for g in groups],
            F.col("_bucket").alias("_w_bucket"),
            (F.col("_end") - F.col("_rows")).alias("_start"),
            "n",
        )
    )
    same = [F.col(g).eqNullSafe(F.col(f"_w_{g}")) for g in groups] + [F.col("_bucket") == F.col("_w_bucket")]
    values = (
        rows.join(wanted, same)
        .groupBy(*groups, "_bucket", "_start", "n", "_v")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_end", F.col("_start") + F.sum("_rows").over(Window.partitionBy(*groups, "_bucket").orderBy("_v")))
    )
    picked = values.groupBy(*groups).agg(
        F.max("n").alias("n"),
        *[
            F.max(F.when(here(rank), F.col("_v"))).alias(f"_{side}{i}")
            for i, pair in enumerate(ranks)
            for side, rank in zip(("lo", "hi"), pair)
        ],
    )
    between = [
        F.col(f"_lo{i}") + (place - ranks[i][0]) * (F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i, place in enumerate(places)
    ]
    # Held, so that the scalar subqueries and joins reading it do not rerun the counts.
    return held_if_small(picked.select(*groups, "n", *[q.alias(quantile_col(i)) for i, q in enumerate(between)]))


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 100000,
) -> DataFrame:
    """Approximate quantiles with Spark's mergeable sketch (``percentile_approx``).

    Each quantile is an actual value of the group whose rank is within
    ``n / accuracy`` of the exact rank; memory per group is bounded by the
    accuracy, not the group size.  Same output layout as ``exact_quantiles``
    but with double quantiles.
    """
    groups = list(group_cols)
    v = F.col(value).cast(T.DoubleType())
    arr = F.percentile_approx(v, [float(p) for p in probs], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), arr.alias("_qs"))
    return agg.select(*groups, "n", *[F.col("_qs")[i].alias(quantile_col(i)) for i in range(len(probs))])
