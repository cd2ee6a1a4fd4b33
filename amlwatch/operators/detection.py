"""Detection rules: flags, alerts, structuring, cash bands and amount outliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amlwatch import config
from amlwatch.functions.columns import (
    count_true,
    half_up_amount_mean,
    half_up_ratio,
    in_list,
    is_cash,
    is_high_risk,
    money_sum,
    strict_date,
)
from amlwatch.functions.materialize import held_if_small
from amlwatch.functions.quantiles import approx_quantiles, exact_quantiles

AMOUNT = "amount_cad"


def _dec(x) -> Column:
    return F.lit(Decimal(str(x))).cast(T.DecimalType(18, 2))


def flag_reason_rule(
    cash_types=config.CASH_TYPES,
    high_risk_countries=config.HIGH_RISK_COUNTRIES,
    round_amounts=config.ROUND_AMOUNTS,
    threshold=config.REPORTING_THRESHOLD,
    window=config.STRUCTURING_WINDOW,
    high_risk_floor=config.HIGH_RISK_AMOUNT_FLOOR,
) -> Column:
    """The flag reason of a transaction row; the first rule that holds wins.

    Round cash amounts, then cash in the structuring band just under the
    reporting threshold, then high-risk jurisdictions above the amount floor.
    A null amount, type or country fails every rule that needs it.
    """
    amount = F.col(AMOUNT)
    cash = is_cash("transaction_type", cash_types)
    round_amount = in_list(amount, [_dec(a) for a in round_amounts])
    band = amount.between(_dec(Decimal(threshold) - Decimal(window)), _dec(Decimal(threshold) - Decimal("0.01")))
    return (
        F.when(cash & round_amount, F.lit(config.REASON_ROUND_AMOUNT))
        .when(cash & band, F.lit(config.REASON_STRUCTURING))
        .when(
            is_high_risk("counterparty_country", high_risk_countries) & (amount > _dec(high_risk_floor)),
            F.lit(config.REASON_HIGH_RISK),
        )
    )


def flag_transactions(txns: DataFrame, **rules) -> DataFrame:
    """Apply the detection rules to every row, replacing the delivered flags.

    Works on batch and streaming DataFrames alike; one output row per input row.
    """
    reason = flag_reason_rule(**rules)
    return txns.withColumn("flag_reason", reason).withColumn("is_flagged", F.col("flag_reason").isNotNull())


def alert_id_for(transaction_id: Column) -> Column:
    """Stable alert id derived from the transaction id (same on every run)."""
    return F.concat(F.lit("ALT-"), transaction_id)


def derive_alerts(txns: DataFrame, dispositions: DataFrame | None = None) -> DataFrame:
    """Open one alert per flagged transaction id, waiting for review.

    The values come from the id's flagged row with the latest ``loaded_at``
    (ties: greatest amount, nulls last), so a re-sent or corrected record
    yields one alert.  ``alert_date`` is the strict transaction date.  An
    optional ``dispositions`` table (``transaction_id, status, assigned_to``,
    optionally ``decided_at``) supplies review status and analyst, the latest
    decision per transaction when there are several; without it alerts are
    ``Under Review`` and unassigned.
    """
    latest = F.max_by(
        F.struct("customer_id", "transaction_date", "flag_reason", AMOUNT),
        F.struct("loaded_at", F.col(AMOUNT).isNotNull(), F.col(AMOUNT)),
    )
    picked = (
        txns.where(F.col("is_flagged") == F.lit(True))
        .groupBy("transaction_id")
        .agg(latest.alias("_r"))
    )
    alerts = picked.select(
        alert_id_for(F.col("transaction_id")).alias("alert_id"),
        "transaction_id",
        F.col("_r.customer_id").alias("customer_id"),
        strict_date(F.col("_r.transaction_date")).alias("alert_date"),
        F.col("_r.flag_reason").alias("flag_reason"),
        F.col(f"_r.{AMOUNT}").alias(AMOUNT),
        F.lit(config.STATUS_UNDER_REVIEW).alias("status"),
        F.lit(None).cast(T.StringType()).alias("assigned_to"),
    )
    if dispositions is None:
        return alerts
    decided = ["decided_at"] if "decided_at" in dispositions.columns else []
    order = F.struct(*decided, "status", "assigned_to")  # a fixed choice among decisions of the same moment
    d = dispositions.groupBy("transaction_id").agg(
        F.max_by(F.struct(F.col("status").alias("_s"), F.col("assigned_to").alias("_a")), order).alias("_d")
    ).select("transaction_id", "_d._s", "_d._a")
    return alerts.join(d, "transaction_id", "left").select(
        "alert_id",
        "transaction_id",
        "customer_id",
        "alert_date",
        "flag_reason",
        AMOUNT,
        F.coalesce("_s", "status").alias("status"),
        F.col("_a").alias("assigned_to"),
    )


def structuring_band(
    threshold=config.REPORTING_THRESHOLD, window=config.STRUCTURING_WINDOW, cash_types=config.CASH_TYPES
) -> Column:
    """Cash rows with threshold - window <= amount <= threshold - 0.01."""
    lo = _dec(Decimal(threshold) - Decimal(window))
    hi = _dec(Decimal(threshold) - Decimal("0.01"))
    return is_cash("transaction_type", cash_types) & F.col(AMOUNT).between(lo, hi)


def detect_structuring(
    txns: DataFrame,
    threshold=config.REPORTING_THRESHOLD,
    window=config.STRUCTURING_WINDOW,
    min_count: int = 2,
) -> DataFrame:
    """Customers with at least ``min_count`` cash rows just below the threshold.

    The band filter runs before the shuffle, so only near-threshold cash rows
    are aggregated (map-side partial sums first).
    """
    return (
        txns.where(structuring_band(threshold, window))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), money_sum(AMOUNT).alias("total_amount"))
        .where(F.col("txn_count") >= min_count)
        .select(
            "customer_id",
            "txn_count",
            "total_amount",
            half_up_amount_mean(F.col("total_amount"), F.col("txn_count")).alias("avg_amount"),
        )
        .orderBy(F.col("txn_count").desc(), "customer_id")
    )


# Cash amount bands: label and exclusive upper bound, tried in order; the last
# label takes everything else, including the top edge and null amounts.
CASH_BANDS: tuple[tuple[str, int], ...] = (
    ("< $1K", 1000),
    ("$1K–$5K", 5000),
    ("$5K–$9K", 9000),
    ("$9K–$9.5K", 9500),
    ("$9.5K–$9.999K ⚠", 10000),
)
THRESHOLD_BAND = "= $10K (Threshold)"
MID_BAND = ("$10K–$25K", 25000)
TOP_BAND = "> $25K"


def cash_band(amount: Column) -> Column:
    expr = None
    for label, upper in CASH_BANDS:
        cond = amount < _dec(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(amount == _dec(config.REPORTING_THRESHOLD), F.lit(THRESHOLD_BAND))
    expr = expr.when(amount < _dec(MID_BAND[1]), F.lit(MID_BAND[0]))
    return expr.otherwise(F.lit(TOP_BAND))


def structuring_zone(amount: Column, threshold=config.REPORTING_THRESHOLD, window=config.STRUCTURING_WINDOW) -> Column:
    """9,500 <= amount < 10,000 (false for null)."""
    lo = _dec(Decimal(threshold) - Decimal(window))
    return F.coalesce((amount >= lo) & (amount < _dec(threshold)), F.lit(False))


def cash_amount_bands(txns: DataFrame) -> DataFrame:
    """Cash rows counted and summed per amount band, zone band marked."""
    amount = F.col(AMOUNT)
    return (
        txns.where(is_cash())
        .groupBy(cash_band(amount).alias("amount_band"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            money_sum(amount).alias("total_amount"),
            F.bool_or(structuring_zone(amount)).alias("structuring_zone"),
        )
        .orderBy(F.col("count").desc(), "amount_band")
    )


def structuring_zone_count(txns: DataFrame) -> DataFrame:
    """Number of cash rows with 9,500 <= amount < 10,000."""
    lo = _dec(Decimal(config.REPORTING_THRESHOLD) - Decimal(config.STRUCTURING_WINDOW))
    zone = is_cash() & (F.col(AMOUNT) >= lo) & (F.col(AMOUNT) < _dec(config.REPORTING_THRESHOLD))
    return txns.where(zone).agg(F.count(F.lit(1)).alias("zone_txns"))


ANOMALY_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_type",
    AMOUNT,
    "is_flagged",
)


def _outliers(txns: DataFrame, fences: DataFrame) -> DataFrame:
    t = txns.where(F.col(AMOUNT).isNotNull()).alias("t")
    f = fences.alias("f")
    joined = t.join(f, F.col("t.transaction_type").eqNullSafe(F.col("f.transaction_type")))
    amt = F.col(f"t.{AMOUNT}")
    out = joined.where((amt < F.col("f._lower")) | (amt > F.col("f._upper")))
    return out.select(*[F.col(f"t.{c}").alias(c) for c in ANOMALY_COLUMNS], F.lit(True).alias("is_anomaly")).orderBy(
        F.col(AMOUNT).desc()
    )


def _sketch_quartiles(txns: DataFrame) -> DataFrame:
    """Quartiles that are amounts of the group at ranks close to 0.25*n and 0.75*n.

    The sketch rounds ranks down, by up to a rank.  It is therefore asked for a
    few probabilities from each quartile upwards, and the amount whose rank
    lies nearest is taken.
    """
    quartiles, steps = (0.25, 0.75), (0.0, 0.005, 0.01, 0.015, 0.02)
    asked = [round(p + step, 3) for p in quartiles for step in steps]
    found = approx_quantiles(txns, AMOUNT, asked, ["transaction_type"])

    def nearest(k: int) -> Column:
        options = range(k * len(steps), (k + 1) * len(steps))
        away = [F.abs(F.ceil(F.col("n") * asked[i]) - 1 - F.col("n") * quartiles[k]).cast("double") for i in options]
        return F.array_min(F.array(*[F.struct(a.alias("away"), F.col(f"q{i}").alias("at")) for a, i in zip(away, options)]))["at"]

    return held_if_small(found.select("transaction_type", "n", nearest(0).alias("q0"), nearest(1).alias("q1")))


def amount_fences(txns: DataFrame, lower=config.IQR_LOWER, upper=config.IQR_UPPER, approx: bool = False) -> DataFrame:
    """Per transaction type: q1, q3 and the outlier fences q1 - lower*IQR, q3 + upper*IQR."""
    if approx:
        q = _sketch_quartiles(txns)
    else:
        q = exact_quantiles(txns, AMOUNT, [0.25, 0.75], ["transaction_type"])
    lo_k = F.lit(Decimal(str(lower))) if not approx else F.lit(float(lower))
    up_k = F.lit(Decimal(str(upper))) if not approx else F.lit(float(upper))
    iqr = F.col("q1") - F.col("q0")
    return q.select(
        "transaction_type",
        F.col("q0").alias("q1"),
        F.col("q1").alias("q3"),
        (F.col("q0") - lo_k * iqr).alias("_lower"),
        (F.col("q1") + up_k * iqr).alias("_upper"),
    )


def amount_anomalies(txns: DataFrame, lower=config.IQR_LOWER, upper=config.IQR_UPPER) -> DataFrame:
    """Rows whose amount lies strictly outside its type's IQR fences (exact quartiles)."""
    return _outliers(txns, amount_fences(txns, lower, upper))


def amount_anomalies_approx(txns: DataFrame, lower=config.IQR_LOWER, upper=config.IQR_UPPER) -> DataFrame:
    """As ``amount_anomalies`` with sketch quartiles, for very large types."""
    return _outliers(txns, amount_fences(txns, lower, upper, approx=True))


def anomaly_rule_overlap(anomalies: DataFrame) -> DataFrame:
    """How many outliers the upstream rules already flagged, and what share."""
    agg = anomalies.agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        count_true(F.col("is_flagged")).cast("long").alias("flagged_anomalies"),
    )
    return agg.select(
        "anomaly_count",
        "flagged_anomalies",
        half_up_ratio(F.col("flagged_anomalies") * 100, F.col("anomaly_count"), 1).alias("flagged_pct"),
    )
