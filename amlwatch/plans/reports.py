"""Compliance reports, exposure, KPI and trend jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amlwatch.operators import exposure, reports, trends
from amlwatch.sources.tables import read_alerts, read_customers, read_txns


def structuring_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structuring suspects with customer context (SQL report)."""
    return reports.structuring_suspects(read_customers(spark, tables_dir), read_txns(spark, tables_dir))


def high_risk_jurisdiction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure above 5,000 to high-risk jurisdictions per customer and country (SQL report)."""
    return reports.high_risk_jurisdiction(read_customers(spark, tables_dir), read_txns(spark, tables_dir))


def alert_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert queue by analyst and status with each status's share of the queue (SQL report)."""
    return reports.alert_aging(read_alerts(spark, tables_dir))


def pep_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Politically exposed customers' activity for enhanced due diligence (SQL report)."""
    return reports.pep_exposure(read_customers(spark, tables_dir), read_txns(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume and flag rate per type with running and rolling figures (SQL report)."""
    return reports.monthly_trend(read_txns(spark, tables_dir))


def jurisdiction_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, value and flag rate per counterparty country."""
    return exposure.jurisdiction_exposure(read_txns(spark, tables_dir))


def alert_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert-queue key figures in one row."""
    return exposure.alert_kpis(read_alerts(spark, tables_dir))


def alert_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts by status, flag reason and analyst in one long table."""
    return exposure.alert_breakdowns(read_alerts(spark, tables_dir))


def monthly_type_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, amount and flag rate per calendar month and transaction type."""
    return trends.monthly_type_trends(read_txns(spark, tables_dir))


def monthly_trends_for_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """The monthly trend endpoint for one calendar year (2024 unless given)."""
    return trends.monthly_type_trends(read_txns(spark, tables_dir), year=year)


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, flags and flag rate per calendar month."""
    return trends.monthly_totals(read_txns(spark, tables_dir))


def peak_flag_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month with the most flags and the mean monthly flag rate."""
    return trends.peak_flag_month(read_txns(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str, bins: int = 50, trim: float = 0.99) -> DataFrame:
    """Equal-width histogram of amounts below the 99th percentile by type and flag."""
    return trends.amount_histogram(read_txns(spark, tables_dir), bins, trim)


def alert_backlog_age(spark: SparkSession, tables_dir: str, as_of, max_age_days: int = 30) -> DataFrame:
    """Open alerts per analyst with their ages on ``as_of``."""
    return exposure.alert_backlog_age(read_alerts(spark, tables_dir), as_of, max_age_days)
