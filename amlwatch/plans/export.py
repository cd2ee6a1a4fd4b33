"""Batch export, the SQL report suite, the statistical review and the daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.operators import detection, exposure, quality, reports, risk, trends, velocity
from amlwatch.session import join_path, new_work_dir
from amlwatch.sources import csv as csv_io
from amlwatch.sources.tables import load_tables

EXPORT_TABLES = (
    "customers",
    "transactions",
    "alerts",
    "structuring_suspects",
    "customer_risk_scores",
    "jurisdiction_exposure",
)


def _count_rows(spark: SparkSession, name: str, frame: DataFrame, label: str) -> DataFrame:
    return frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")


def aml_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three inputs and three derived tables as headered CSV folders.

    Each derived table is computed once, as it is written; a rerun replaces
    the folders.  Returns ``table_name, row_count`` counted from what was
    written, read back with the declared schemas.
    """
    out_dir = out_dir or new_work_dir(spark, "aml_export")
    t = load_tables(spark, tables_dir)
    outputs = {
        "customers": t.customers,
        "transactions": t.txns,
        "alerts": t.alerts,
        "structuring_suspects": detection.detect_structuring(t.txns),
        "customer_risk_scores": risk.customer_risk_score(t.customers, t.txns, t.alerts),
        "jurisdiction_exposure": exposure.jurisdiction_exposure(t.txns),
    }
    counts = []
    for name in EXPORT_TABLES:
        path = join_path(out_dir, name)
        csv_io.write_csv(outputs[name], path)
        counts.append(_count_rows(spark, name, csv_io.read_csv(spark, path, outputs[name].schema), "table_name"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def sql_report_suite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the SQL views, run the five reports as SQL and write each one.

    Returns ``report_name, row_count`` counted from the written reports.
    """
    out_dir = out_dir or new_work_dir(spark, "sql_report_suite")
    t = load_tables(spark, tables_dir)
    reports.register_views(t.customers, t.txns, t.alerts)
    views = {name: spark.table(name) for name in reports.VIEW_NAMES}
    bindings = {
        "structuring_suspects": ("customers", "transactions"),
        "high_risk_jurisdiction": ("customers", "transactions"),
        "alert_aging": ("alerts",),
        "pep_exposure": ("customers", "transactions"),
        "monthly_trend": ("transactions",),
    }
    counts = []
    for name in reports.REPORT_NAMES:
        df = reports.run_report(spark, name, **{v: views[v] for v in bindings[name]})
        path = join_path(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        counts.append(_count_rows(spark, name, spark.read.parquet(path), "report_name"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


CHART_TABLES = ("amount_histogram", "monthly_totals", "risk_tier_share", "cash_amount_bands")


def statistical_review(spark: SparkSession, export_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary figures of the statistical review over an export's CSV folders.

    Reads transactions, customers and risk scores from the headered CSV
    written by :func:`aml_export` with typed date, amount and flag.  Fails if a
    customer has no score.  Writes the four chart tables and the one-row
    summary, and returns the summary.
    """
    out_dir = out_dir or new_work_dir(spark, "statistical_review")
    # Parsed once: the aggregates below read the typed copy, and only the columns they need.
    typed = join_path(out_dir, "transactions")
    csv_io.read_transactions_csv(spark, join_path(export_dir, "transactions")).write.mode("overwrite").parquet(typed)
    txns = spark.read.parquet(typed)
    scores = csv_io.read_risk_scores_csv(spark, join_path(export_dir, "customer_risk_scores"))
    customers = csv_io.read_customers_csv(spark, join_path(export_dir, "customers"))
    if unscored := customers.join(scores, "customer_id", "left_anti").count():
        raise ValueError(f"{unscored} customer records have no risk score; export the tables again")
    charts = {
        "amount_histogram": trends.amount_histogram(txns),
        "monthly_totals": trends.monthly_totals(txns),
        "risk_tier_share": risk.risk_tier_share(scores),
        "cash_amount_bands": detection.cash_amount_bands(txns),
    }
    for name in CHART_TABLES:
        charts[name].write.mode("overwrite").parquet(join_path(out_dir, name))
    overlap = detection.anomaly_rule_overlap(detection.amount_anomalies(txns))
    peak = trends.peak_flag_month(txns).select(F.struct("*")).scalar()
    zone = detection.structuring_zone_count(txns).select("zone_txns").scalar()
    summary = overlap.select(
        "anomaly_count",
        "flagged_anomalies",
        F.col("flagged_pct").alias("flagged_anomaly_pct"),
        peak.getField("peak_month").alias("peak_month"),
        peak.getField("peak_flags").alias("peak_flags"),
        peak.getField("avg_monthly_flag_rate_pct").alias("avg_monthly_flag_rate_pct"),
        zone.cast("long").alias("structuring_zone_txns"),
    )
    summary_path = join_path(out_dir, "review_summary")
    summary.write.mode("overwrite").parquet(summary_path)
    return spark.read.parquet(summary_path)


def daily_report_figures(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """The monitoring report's headline figures in one row.

    Each figure is the count or value of the named job over the same inputs,
    attached to the alert KPI row as a scalar subquery.
    """
    t = load_tables(spark, tables_dir)
    def n(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    scores = risk.customer_risk_score(t.customers, t.txns, t.alerts)
    dq = quality.data_quality_summary(t.customers, t.txns, as_of).select(F.struct("*")).scalar()
    kpis = exposure.alert_kpis(t.alerts)
    return kpis.select(
        n(t.txns).alias("transactions"),
        n(t.customers).alias("customers"),
        n(detection.detect_structuring(t.txns)).alias("structuring_customers"),
        n(velocity.velocity_analysis(t.txns)).alias("high_velocity_customers"),
        n(scores.where(F.col("risk_tier") == "Critical")).alias("critical_customers"),
        "total_alerts",
        "escalation_rate_pct",
        "avg_alert_amount_cad",
        "high_value_alerts",
        dq.getField("data_quality_score").alias("data_quality_score"),
        dq.getField("total_issues").alias("total_issues"),
        dq.getField("high_severity").alias("high_severity"),
    )
