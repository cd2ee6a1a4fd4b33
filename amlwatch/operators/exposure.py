"""Exposure by jurisdiction and the alert-queue key figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amlwatch import config
from amlwatch.functions.columns import as_flag, count_true, half_up_amount_mean, half_up_ratio, is_high_risk, money_sum, pct


def jurisdiction_exposure(txns: DataFrame, high_risk_countries=config.HIGH_RISK_COUNTRIES) -> DataFrame:
    """Volume, value and flag rate per counterparty country (text as written)."""
    g = (
        txns.where(F.col("counterparty_country").isNotNull())
        .groupBy("counterparty_country")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            money_sum("amount_cad").alias("_sum"),
            F.count("amount_cad").alias("_priced"),
            count_true(F.col("is_flagged")).cast("long").alias("flagged"),
        )
    )
    return g.select(
        "counterparty_country",
        "txn_count",
        F.coalesce("_sum", F.lit(0).cast("decimal(38,2)")).alias("total_cad"),
        half_up_amount_mean(F.col("_sum"), F.col("_priced")).alias("avg_amount"),
        "flagged",
        as_flag(is_high_risk("counterparty_country", high_risk_countries)).alias("is_high_risk"),
        pct(F.col("flagged"), F.col("txn_count"), 1).alias("flag_rate_pct"),
    ).orderBy(F.col("total_cad").desc(), "counterparty_country")


def alert_kpis(alerts: DataFrame, high_value=config.HIGH_VALUE_ALERT) -> DataFrame:
    """Total alerts, escalation rate, average amount and high-value alerts (one row)."""
    a = alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("status") == F.lit(config.STATUS_ESCALATED)).alias("_esc"),
        F.sum("amount_cad").cast("decimal(38,2)").alias("_sum"),
        F.count("amount_cad").alias("_priced"),
        F.count_if(F.col("amount_cad") > F.lit(high_value)).cast("long").alias("high_value_alerts"),
    )
    return a.select(
        "total_alerts",
        pct(F.col("_esc"), F.greatest(F.col("total_alerts"), F.lit(1)), 1).alias("escalation_rate_pct"),
        half_up_amount_mean(F.col("_sum"), F.col("_priced")).alias("avg_alert_amount_cad"),
        "high_value_alerts",
    )


BREAKDOWN_DIMENSIONS = ("status", "flag_reason", "assigned_to")


def alert_breakdowns(alerts: DataFrame, dimensions=BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Alert counts per value of each dimension in one long table; nulls dropped.

    One scan: each row is expanded to one (dimension, value) pair per
    dimension before the partial aggregation, so the shuffle carries counts.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    )
    return (
        alerts.select(pairs.alias("_p"))
        .select("_p.dimension", "_p.value")
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("dimension", F.col("count").desc(), "value")
    )


OPEN_STATUSES = (config.STATUS_UNDER_REVIEW,)


def alert_backlog_age(alerts: DataFrame, as_of, max_age_days: int = 30) -> DataFrame:
    """Open alerts per analyst (null = unassigned) with their ages in days on ``as_of``.

    An alert is open while it is under review or has no status yet.  Ages
    come from ``alert_date``; alerts without one are counted but not aged.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    status = F.col("status")
    open_alert = status.isNull() | status.isin(list(OPEN_STATUSES))
    age = F.datediff(F.lit(as_of), F.col("alert_date"))
    g = alerts.where(open_alert).groupBy("assigned_to").agg(
        F.count(F.lit(1)).alias("open_alerts"),
        F.min("alert_date").alias("oldest_alert_date"),
        F.max(age).alias("max_age_days"),
        F.sum(age).alias("_age_sum"),
        F.count(age).alias("_aged"),
        F.count_if(age > max_age_days).alias("over_age_limit"),
    )
    return g.select(
        "assigned_to",
        "open_alerts",
        "oldest_alert_date",
        "max_age_days",
        half_up_ratio(F.col("_age_sum"), F.col("_aged"), 1).alias("avg_age_days"),
        "over_age_limit",
    ).orderBy(F.col("open_alerts").desc(), F.col("assigned_to").asc_nulls_first())
