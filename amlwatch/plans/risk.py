"""Risk-score jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch import schemas
from amlwatch.operators import risk, risk_history, search
from amlwatch.sources.tables import load_tables


def risk_scores(spark: SparkSession, tables_dir: str, scores_path: str | None = None) -> DataFrame:
    """Risk scores: read from a stored table when ``scores_path`` is given, else computed."""
    if scores_path:
        return spark.read.schema(schemas.RISK_SCORES).parquet(scores_path)
    t = load_tables(spark, tables_dir)
    return risk.customer_risk_score(t.customers, t.txns, t.alerts)


def store_risk_scores(spark: SparkSession, tables_dir: str, scores_path: str) -> DataFrame:
    """Compute the risk scores once and store them as Parquet for the searches and lookups."""
    risk_scores(spark, tables_dir).write.mode("overwrite").parquet(scores_path)
    return risk_scores(spark, tables_dir, scores_path)


def customer_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite risk score and tier of every customer, highest first."""
    return risk_scores(spark, tables_dir).orderBy(
        F.col("composite_risk_score").desc_nulls_last(), "customer_id"
    )


def risk_score_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving form of the score with its nested parts."""
    t = load_tables(spark, tables_dir)
    return risk.risk_score_breakdown(t.customers, t.txns, t.alerts)


def critical_customers(spark: SparkSession, tables_dir: str, k: int = 10, scores_path: str | None = None) -> DataFrame:
    """The k highest-scoring Critical customers."""
    return risk.critical_customers(risk_scores(spark, tables_dir, scores_path), k)


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, average score and flagged rows per tier and segment."""
    return risk.risk_distribution(risk_scores(spark, tables_dir))


def risk_tier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tier's share of its segment's customers."""
    return risk.risk_tier_share(risk_scores(spark, tables_dir))


def risk_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per risk tier."""
    return risk.risk_tier_counts(risk_scores(spark, tables_dir))


def search_risk_scores(
    spark: SparkSession,
    tables_dir: str,
    tier: str | None = None,
    segment: str | None = None,
    min_score=None,
    scores_path: str | None = None,
) -> DataFrame:
    """Risk scores filtered by tier, segment and minimum score."""
    return search.search_risk_scores(risk_scores(spark, tables_dir, scores_path), tier, segment, min_score)


def lookup_risk_profiles(spark: SparkSession, tables_dir: str, ids, scores_path: str | None = None) -> DataFrame:
    """Risk profiles of the given customer ids."""
    return search.lookup_risk_profiles(risk_scores(spark, tables_dir, scores_path), ids)


def risk_score_drift(spark: SparkSession, tables_dir: str, baseline: dt.date, dates: Sequence[dt.date]) -> DataFrame:
    """How far the distribution of risk scores has moved from ``baseline`` to each of ``dates``."""
    t = load_tables(spark, tables_dir)
    return risk_history.risk_score_drift(t.customers, t.txns, t.alerts, baseline, dates)


def risk_tier_history(spark: SparkSession, tables_dir: str, since: dt.date) -> DataFrame:
    """From when to when each customer was in which risk tier."""
    t = load_tables(spark, tables_dir)
    return risk_history.risk_tier_history(t.customers, t.txns, t.alerts, since)
