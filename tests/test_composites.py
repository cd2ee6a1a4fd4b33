"""Composite jobs equal the queries they are made of."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from amlwatch.operators import detection, exposure, quality, risk, trends, velocity
from amlwatch.plans import export
from amlwatch.sources.tables import load_tables
from helpers import rows_of

CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2025, 1, 31)


def test_daily_report_figures(spark, sf001):
    t = load_tables(spark, sf001)
    row = export.daily_report_figures(spark, sf001, AS_OF).collect()[0]
    kpi = exposure.alert_kpis(t.alerts).collect()[0]
    dq = quality.data_quality_report(t.customers, t.txns, AS_OF).collect()
    scores = risk.customer_risk_score(t.customers, t.txns, t.alerts)
    assert row.transactions == t.txns.count() and row.customers == t.customers.count()
    assert row.structuring_customers == detection.detect_structuring(t.txns).count()
    assert row.high_velocity_customers == velocity.velocity_analysis(t.txns).count()
    assert row.critical_customers == scores.where(F.col("risk_tier") == "Critical").count()
    assert (row.total_alerts, row.escalation_rate_pct, row.avg_alert_amount_cad, row.high_value_alerts) == tuple(kpi)
    assert row.total_issues == (dq[0].total_issues if dq else 0)
    assert row.data_quality_score == (dq[0].data_quality_score if dq else 100.0)


def test_statistical_review(spark, sf001, workdir):
    exp = os.path.join(workdir, "export")
    export.aml_export(spark, sf001, exp).collect()
    out = os.path.join(workdir, "review")
    row = export.statistical_review(spark, exp, out).collect()[0]
    t = load_tables(spark, sf001)
    overlap = detection.anomaly_rule_overlap(detection.amount_anomalies(t.txns)).collect()[0]
    peak = trends.peak_flag_month(t.txns).collect()[0]
    zone = detection.structuring_zone_count(t.txns).collect()[0]
    assert (row.anomaly_count, row.flagged_anomalies, row.flagged_anomaly_pct) == tuple(overlap)
    assert (row.peak_month, row.peak_flags) == (peak.peak_month, peak.peak_flags)
    assert abs(row.avg_monthly_flag_rate_pct - peak.avg_monthly_flag_rate_pct) < 1e-9
    assert row.structuring_zone_txns == zone.zone_txns
    assert rows_of(spark.read.parquet(os.path.join(out, "monthly_totals"))) == rows_of(trends.monthly_totals(t.txns))
    assert rows_of(spark.read.parquet(os.path.join(out, "cash_amount_bands"))) == rows_of(
        detection.cash_amount_bands(t.txns)
    )
    scores = risk.customer_risk_score(t.customers, t.txns, t.alerts)
    assert rows_of(spark.read.parquet(os.path.join(out, "risk_tier_share"))) == rows_of(risk.risk_tier_share(scores))
    assert rows_of(spark.read.parquet(os.path.join(out, "amount_histogram"))) == rows_of(
        trends.amount_histogram(t.txns)
    )
