"""Monthly trends, the peak flag month and the amount histogram."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amlwatch.functions.columns import count_true, money_sum, strict_date
from amlwatch.functions.quantiles import exact_quantiles


def dated_rows(txns: DataFrame) -> DataFrame:
    """Rows with a strict ``yyyy-MM-dd`` transaction date, as ``txn_date``."""
    return txns.withColumn("txn_date", strict_date("transaction_date")).where(F.col("txn_date").isNotNull())


def monthly_type_trends(txns: DataFrame, year: int | None = None) -> DataFrame:
    """Rows, amount and flag rate per calendar month and transaction type.

    With ``year`` only that calendar year is kept.  ISO dates sort as text, so
    the bound is a text range that reaches the Parquet scan.
    """
    if year is not None:
        first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
        txns = txns.where(F.col("transaction_date").between(first.isoformat(), last.isoformat()))
    d = dated_rows(txns)
    g = d.groupBy(F.trunc("txn_date", "month").alias("month"), "transaction_type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        money_sum("amount_cad").alias("total_amount"),
        count_true(F.col("is_flagged")).cast("long").alias("flag_count"),
    )
    return g.withColumn("flag_rate", F.col("flag_count") / F.col("txn_count")).orderBy(
        "month", F.col("transaction_type").asc_nulls_first()
    )


def monthly_totals(txns: DataFrame) -> DataFrame:
    """Rows, flags and flag rate per calendar month across all types."""
    g = (
        dated_rows(txns)
        .groupBy(F.trunc("txn_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_txns"),
            count_true(F.col("is_flagged")).cast("long").alias("total_flag_count"),
        )
    )
    return g.withColumn("flag_rate", F.col("total_flag_count") / F.col("total_txns")).orderBy("month")


def peak_flag_month(txns: DataFrame) -> DataFrame:
    """Month with most flags (earliest on a tie), its count and the mean monthly rate in percent."""
    m = monthly_totals(txns)
    return m.agg(
        F.min_by("month", F.struct((-F.col("total_flag_count")).alias("f"), F.col("month").alias("m"))).alias(
            "peak_month"
        ),
        F.max("total_flag_count").alias("peak_flags"),
        F.avg(F.col("total_flag_count") * 100.0 / F.col("total_txns")).alias("avg_monthly_flag_rate_pct"),
    )


def amount_histogram(txns: DataFrame, bins: int = 50, trim: float = 0.99) -> DataFrame:
    """Equal-width histogram of amounts below the ``trim`` quantile per type and flag.

    The quantile and the range of the kept amounts are scalar subqueries, so
    no row set is joined or collected; bins are computed exactly in decimal.
    """
    amount = F.col("amount_cad")
    priced = txns.where(amount.isNotNull())
    cut = exact_quantiles(priced, "amount_cad", [trim]).select("q0").scalar()
    kept = priced.where(amount < cut)
    rng = kept.agg(F.struct(F.min("amount_cad").alias("lo"), F.max("amount_cad").alias("hi"))).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    span = (hi - lo).cast(T.DecimalType(38, 2))
    scaled = ((amount - lo) * F.lit(bins)).cast(T.DecimalType(38, 2))
    floor_div = ((scaled - scaled % span) / span).cast("long")
    bin_no = F.when(span == F.lit(Decimal(0)), F.lit(1)).otherwise(F.least(F.lit(bins).cast("long"), floor_div + 1))
    width = (hi.cast("double") - lo.cast("double")) / bins
    g = kept.withColumn("bin", bin_no.cast("int")).groupBy("bin", "transaction_type", "is_flagged").agg(
        F.count(F.lit(1)).alias("count")
    )
    return g.select(
        "bin",
        (lo.cast("double") + (F.col("bin") - 1) * width).alias("bin_low"),
        (lo.cast("double") + F.col("bin") * width).alias("bin_high"),
        "transaction_type",
        "is_flagged",
        "count",
    ).orderBy("bin", F.col("transaction_type").asc_nulls_first(), "is_flagged")
