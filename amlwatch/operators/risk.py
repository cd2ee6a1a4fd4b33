"""Customer risk scoring and the tables built on the scores.

The score adds five parts: onboarding rating, PEP status, the flagged share
of the customer's transactions (behaviour), high-risk-jurisdiction activity
and escalated alerts.  Transactions and alerts are aggregated per customer
before they meet the customer table, so each join is one row per customer on
both sides and the three inputs are each shuffled once by ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amlwatch import config
from amlwatch.functions.columns import count_true, half_up_ratio, is_high_risk, is_true

TIER_ORDER = {tier: i for i, tier in enumerate(config.RISK_TIERS)}


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One record per customer id (re-sent KYC records are identical copies)."""
    return customers.dropDuplicates(["customer_id"])


def customer_activity(txns: DataFrame, high_risk_countries=config.HIGH_RISK_COUNTRIES) -> DataFrame:
    """Per customer: rows, flagged rows, exact amount sum, high-risk-country rows."""
    return txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_txns"),
        count_true(F.col("is_flagged")).cast("long").alias("flagged_txns"),
        F.sum("amount_cad").cast("decimal(38,2)").alias("_amount"),
        F.count_if(is_high_risk("counterparty_country", high_risk_countries)).cast("long").alias("hrc_txn_count"),
    )


def customer_escalations(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("status") == F.lit(config.STATUS_ESCALATED)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("escalations")
    )


def _features(customers: DataFrame, txns: DataFrame, alerts: DataFrame) -> DataFrame:
    cu = distinct_customers(customers)
    act = customer_activity(txns)
    esc = customer_escalations(alerts)
    return (
        cu.join(act, "customer_id", "left")
        .join(esc, "customer_id", "left")
        .withColumn("total_txns", F.coalesce("total_txns", F.lit(0)).cast("long"))
        .withColumn("flagged_txns", F.coalesce("flagged_txns", F.lit(0)).cast("long"))
        .withColumn("total_amount", F.coalesce("_amount", F.lit(0).cast("decimal(38,2)")))
        .withColumn("hrc_txn_count", F.coalesce("hrc_txn_count", F.lit(0)).cast("long"))
        .withColumn("escalations", F.coalesce("escalations", F.lit(0)).cast("long"))
        .drop("_amount")
    )


def _base_points(rating: Column, default: int | None) -> Column:
    expr = None
    for name, pts in config.RATING_BASE_POINTS.items():
        cond = rating == F.lit(name)
        expr = F.when(cond, F.lit(pts)) if expr is None else expr.when(cond, F.lit(pts))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def _integer_parts(base: Column) -> tuple[Column, Column, Column, Column]:
    pep = F.when(is_true(F.col("is_pep")), F.lit(config.PEP_POINTS)).otherwise(F.lit(0))
    juris = F.least(F.lit(config.JURISDICTION_CAP), F.col("hrc_txn_count") * config.JURISDICTION_POINTS_PER_TXN)
    escal = F.least(F.lit(config.ESCALATION_CAP), F.col("escalations") * config.ESCALATION_POINTS_PER_ALERT)
    return base, pep, juris, escal


def _behaviour_terms() -> tuple[Column, Column]:
    """Behaviour = min(cap, cap * flagged / max(total, 1)) as numerator / denominator."""
    den = F.greatest(F.col("total_txns"), F.lit(1))
    num = F.least(F.col("flagged_txns"), den) * config.BEHAVIOUR_CAP
    return num, den


def score_features(features: DataFrame) -> DataFrame:
    """``features`` with the score's parts, the composite score and its tier.

    Takes one row per customer, and date if any, with the onboarding rating, the
    PEP status and the counts behind the score.
    """
    base, pep, juris, escal = _integer_parts(_base_points(F.col("risk_rating"), None))
    num, den = _behaviour_terms()
    whole = base + pep + juris + escal
    exact_num = whole * den + num
    capped = exact_num >= F.lit(config.SCORE_CAP) * den
    score = F.when(base.isNotNull(), F.when(capped, F.lit(float(config.SCORE_CAP))).otherwise(half_up_ratio(exact_num, den, 1)))
    out = features.select(
        *features.columns,
        base.cast("double").alias("score_base"),
        pep.cast("double").alias("score_pep"),
        (num.cast("double") / den.cast("double")).alias("score_behaviour"),
        juris.cast("double").alias("score_jurisdiction"),
        escal.cast("double").alias("score_escalations"),
        score.alias("composite_risk_score"),
    )
    s = F.col("composite_risk_score")
    tier = (
        F.when(s.isNull(), F.lit(None))
        .when(s <= 25, F.lit("Low"))
        .when(s <= 50, F.lit("Medium"))
        .when(s <= 75, F.lit("High"))
        .otherwise(F.lit("Critical"))
    )
    return out.withColumn("risk_tier", tier.cast("string"))


def customer_risk_score(customers: DataFrame, txns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Composite AML risk score and tier for every customer.

    The total is computed exactly as (integer parts x n + 30 x flagged) / n,
    so the half-up rounding to one decimal and the tier edges never depend on
    binary floating point.  An unknown onboarding rating gives a null score
    and tier.  Tiers on the rounded score: (0,25] Low, (25,50] Medium,
    (50,75] High, (75,100] Critical.
    """
    return score_features(_features(customers, txns, alerts)).select(
        "customer_id", "segment", "country_of_origin", "account_opened", "is_pep", "risk_rating",
        "monthly_income_est", "score_base", "score_pep", "score_behaviour", "score_jurisdiction",
        "score_escalations", "total_txns", "flagged_txns", "total_amount", "hrc_txn_count", "escalations",
        "composite_risk_score", "risk_tier",
    )


def risk_score_breakdown(customers: DataFrame, txns: DataFrame, alerts: DataFrame) -> DataFrame:
    """Serving form of the score with a nested breakdown of its parts.

    Unknown ratings score base 10; the tier is taken on the unrounded total
    with inclusive lower edges (>= 75 Critical, >= 50 High, >= 25 Medium).
    """
    f = _features(customers, txns, alerts)
    base, pep, juris, escal = _integer_parts(_base_points(F.col("risk_rating"), config.RATING_BASE_POINTS["Low"]))
    num, den = _behaviour_terms()
    exact_num = (base + pep + juris + escal) * den + num
    capped = exact_num >= F.lit(config.SCORE_CAP) * den
    score = F.when(capped, F.lit(float(config.SCORE_CAP))).otherwise(half_up_ratio(exact_num, den, 1))
    tier = (
        F.when(exact_num >= den * 75, F.lit("Critical"))
        .when(exact_num >= den * 50, F.lit("High"))
        .when(exact_num >= den * 25, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    breakdown = F.struct(
        base.cast("double").alias("base"),
        pep.cast("double").alias("pep"),
        half_up_ratio(num, den, 1).alias("behaviour"),
        juris.cast("double").alias("jurisdiction"),
        escal.cast("double").alias("escalations"),
    )
    return f.select(
        "customer_id",
        score.alias("composite_risk_score"),
        tier.alias("risk_tier"),
        "flagged_txns",
        "escalations",
        breakdown.alias("score_breakdown"),
    ).orderBy(F.col("composite_risk_score").desc(), "customer_id")


def critical_customers(risk_scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring Critical customers (a top-k, not a full sort)."""
    return (
        risk_scores.where(F.col("risk_tier") == F.lit("Critical"))
        .orderBy(F.col("composite_risk_score").desc(), F.col("customer_id"))
        .limit(k)
        .select("customer_id", "segment", "composite_risk_score", "risk_tier", "flagged_txns", "escalations")
    )


def tier_rank(tier: Column) -> Column:
    expr = None
    for name, i in TIER_ORDER.items():
        expr = F.when(tier == F.lit(name), F.lit(i)) if expr is None else expr.when(tier == F.lit(name), F.lit(i))
    return expr.otherwise(F.lit(len(TIER_ORDER)))


def risk_distribution(risk_scores: DataFrame) -> DataFrame:
    """Customers per (tier, segment) with average score and flagged rows."""
    return (
        risk_scores.groupBy("risk_tier", "segment")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("composite_risk_score").alias("avg_score"),
            F.avg(F.col("flagged_txns").cast("double")).alias("avg_flagged"),
        )
        .orderBy(tier_rank(F.col("risk_tier")), F.col("segment").asc_nulls_first())
    )


def risk_tier_share(risk_scores: DataFrame) -> DataFrame:
    """Each tier's share of the customers of its segment (window over the small aggregate)."""
    counts = risk_scores.groupBy("segment", "risk_tier").agg(F.count(F.lit(1)).alias("count"))
    seg_total = F.sum("count").over(Window.partitionBy("segment"))
    return counts.select("segment", "risk_tier", "count", (F.col("count") / seg_total).alias("share")).orderBy(
        F.col("segment").asc_nulls_first(), tier_rank(F.col("risk_tier"))
    )


def risk_tier_counts(risk_scores: DataFrame) -> DataFrame:
    return (
        risk_scores.groupBy("risk_tier")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("risk_tier").asc_nulls_first())
    )
