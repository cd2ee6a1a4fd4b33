"""Risk scores as they stood at earlier dates, their drift and the history of tiers.

A transaction counts from the day after it was loaded, an alert from the day
after its date.  Both are summed for each customer and date first, so that the
running totals, and all scores, come from one reading of the tables and a
window of a few rows for each customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amlwatch import config
from amlwatch.functions.columns import count_true, is_high_risk, utc_date
from amlwatch.functions.materialize import checkpointed
from amlwatch.operators.drift import DECILES, psi_expr
from amlwatch.operators.risk import distinct_customers, score_features

COUNTS = ("total_txns", "flagged_txns", "hrc_txn_count", "escalations")
#: Stability index below which scores are stable, and below which they need a look.
STABLE, INVESTIGATE = 0.1, 0.2


def counts_as_of(customers: DataFrame, txns: DataFrame, alerts: DataFrame, counted_from: Column, since: dt.date) -> DataFrame:
    """What every customer's score is made from, on ``since`` and on each later date on which it changes.

    ``counted_from`` maps ``day``, the first date on which a row counts, to the
    date it is added at, ``since`` at the earliest; rows for which it is null
    never count.  A row holds from ``as_of`` until the day before ``until``, the
    customer's next date; the last one has none.
    """
    loaded = txns.select("*", F.date_add(utc_date("loaded_at"), 1).alias("day")).withColumn("as_of", counted_from)
    active = loaded.groupBy("customer_id", "as_of").agg(
        F.count(F.lit(1)).alias("total_txns"),
        count_true(F.col("is_flagged")).alias("flagged_txns"),
        F.count_if(is_high_risk("counterparty_country")).alias("hrc_txn_count"),
    )
    escalated = alerts.where(F.col("status") == F.lit(config.STATUS_ESCALATED)).withColumn("day", F.date_add("alert_date", 1))
    raised = escalated.withColumn("as_of", counted_from).groupBy("customer_id", "as_of").agg(F.count(F.lit(1)).alias("escalations"))
    started = customers.select("customer_id", F.lit(since).alias("as_of"))
    added = (
        started.unionByName(active, allowMissingColumns=True).unionByName(raised, allowMissingColumns=True)
        .where(F.col("as_of").isNotNull())
    )
    dates = Window.partitionBy("customer_id").orderBy("as_of")
    so_far = dates.rowsBetween(Window.unboundedPreceding, 0)
    totals = added.select(
        "customer_id", "as_of", F.lead("as_of").over(dates).alias("until"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTS],
    )
    # Of several rows of one date, the last has the whole total.
    complete = totals.where(F.col("until").isNull() | (F.col("until") > F.col("as_of")))
    return complete.join(distinct_customers(customers).select("customer_id", "is_pep", "risk_rating"), "customer_id")


def risk_tier_history(customers: DataFrame, txns: DataFrame, alerts: DataFrame, since: dt.date) -> DataFrame:
    """One row per customer and unbroken period in the same tier, from ``since`` on; the last one is open."""
    counted_from = F.greatest("day", F.when(F.col("day").isNotNull(), F.lit(since)))
    counts = counts_as_of(customers, txns, alerts, counted_from, since)
    scores = score_features(counts).select("customer_id", "as_of", "risk_tier")
    days = Window.partitionBy("customer_id").orderBy("as_of")
    changed = F.coalesce(F.lag("as_of").over(days).isNull() | ~F.lag("risk_tier").over(days).eqNullSafe(F.col("risk_tier")), F.lit(True))
    starts = scores.withColumn("_changed", changed).where("_changed")
    return starts.select(
        "customer_id", F.col("as_of").alias("valid_from"), F.date_sub(F.lead("as_of").over(days), 1).alias("valid_to"), "risk_tier"
    )


def _edges(counts: DataFrame) -> Column:
    """Deciles of scores given as (score, n) rows, as a scalar subquery; null without scores."""
    ended = counts.select(
        "score", F.sum("n").over(Window.orderBy("score")).alias("_end"), F.sum("n").over(Window.partitionBy()).alias("_all")
    )
    places = [F.lit(Decimal(str(p))).cast("decimal(20,10)") * (F.col("_all") - 1) for p in DECILES]
    at = lambda rank: F.min(F.when(F.col("_end") > rank, F.col("score")))
    between = [
        at(F.floor(place)) + F.max(place - F.floor(place)).cast("double") * (at(F.ceil(place)) - at(F.floor(place))) for place in places
    ]
    return ended.agg(F.array(*between)).scalar()


def risk_score_drift(customers: DataFrame, txns: DataFrame, alerts: DataFrame, baseline: dt.date, dates: Sequence[dt.date]) -> DataFrame:
    """How far the scores of each date have moved from those of ``baseline``.

    One row per date with the number of scores, their mean, the customers in the
    highest tier, the stability index on the baseline's deciles and a verdict.
    The index is null if either date has no scores.
    """
    days = sorted({baseline, *dates})
    # Rows are added at the first wanted date on which they count.
    wanted = F.get(F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d >= F.col("day")), F.lit(0))
    held = counts_as_of(customers, txns, alerts, wanted, days[0])
    valid = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d >= F.col("as_of")) & (F.col("until").isNull() | (d < F.col("until"))))
    made_from = ["is_pep", "risk_rating", *COUNTS]
    # Customers who are alike on a date are scored once.
    alike = held.select(F.explode(valid).alias("as_of"), *made_from).groupBy("as_of", *made_from).agg(F.count(F.lit(1)).alias("n"))
    scores = score_features(alike).where(F.col("composite_risk_score").isNotNull())
    # Scores have one decimal, so that there are at most 1,001 different ones for each date.
    counts = checkpointed(scores.groupBy("as_of", F.col("composite_risk_score").alias("score")).agg(F.sum("n").alias("n")))
    reference = counts.where(F.col("as_of") == F.lit(baseline))
    binned = counts.withColumn("_edges", _edges(reference)).withColumn("_bin", F.size(F.filter("_edges", lambda e: e <= F.col("score"))))
    shares = lambda total: [F.sum(F.when(F.col("_bin") == k, F.col("n")).otherwise(0)) / total for k in range(len(DECILES) + 1)]
    figures = binned.groupBy("as_of").agg(
        F.sum("n").alias("customers"),
        (F.sum(F.col("score").cast("decimal(5,1)") * F.col("n")).cast("double") / F.sum("n")).alias("avg_score"),
        F.sum(F.when(F.col("score") > 75, F.col("n")).otherwise(0)).alias("critical_customers"),
        F.array(*shares(F.sum("n"))).alias("_shares"),
    )
    expected = figures.where(F.col("as_of") == F.lit(baseline)).select("_shares").scalar()
    asked = customers.sparkSession.createDataFrame([(d,) for d in sorted(set(dates))], "as_of date")
    bins = range(len(DECILES) + 1)
    moved = asked.join(figures, "as_of", "left").withColumn("_expected", expected).withColumn(
        "psi", psi_expr([F.col("_expected")[k] for k in bins], [F.col("_shares")[k] for k in bins])
    )
    psi = F.col("psi")
    verdict = F.when(psi < STABLE, "stable").when(psi < INVESTIGATE, "investigate").when(psi.isNotNull(), "model drift")
    none = F.lit(0).cast("long")
    return moved.select(
        "as_of", F.coalesce("customers", none).alias("customers"), "avg_score", F.coalesce("critical_customers", none).alias("critical_customers"),
        "psi", verdict.alias("verdict"),
    ).orderBy("as_of")
