"""Detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amlwatch import config
from amlwatch.operators import detection, velocity
from amlwatch.sources.tables import read_txns


def flag_transactions(spark: SparkSession, tables_dir: str, **rules) -> DataFrame:
    """Every transaction row re-flagged by the detection rules."""
    out = detection.flag_transactions(read_txns(spark, tables_dir), **rules)
    return out.select(
        "transaction_id", "customer_id", "transaction_type", "amount_cad", "counterparty_country",
        "loaded_at", "is_flagged", "flag_reason",
    )


def derive_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review alert per flagged transaction id."""
    return detection.derive_alerts(read_txns(spark, tables_dir))


def detect_structuring(
    spark: SparkSession, tables_dir: str, threshold=config.REPORTING_THRESHOLD, window=config.STRUCTURING_WINDOW
) -> DataFrame:
    """Customers with two or more cash transactions just below the reporting threshold."""
    return detection.detect_structuring(read_txns(spark, tables_dir), threshold, window)


def rolling_velocity(spark: SparkSession, tables_dir: str, window_days: int = config.VELOCITY_WINDOW_DAYS) -> DataFrame:
    """Seven-day rolling transaction count of every dated transaction."""
    return velocity.rolling_velocity(read_txns(spark, tables_dir), window_days)


def velocity_analysis(
    spark: SparkSession,
    tables_dir: str,
    window_days: int = config.VELOCITY_WINDOW_DAYS,
    threshold_count: int = config.VELOCITY_THRESHOLD_COUNT,
) -> DataFrame:
    """Customers whose rolling count reaches the threshold, with their largest burst."""
    return velocity.velocity_analysis(read_txns(spark, tables_dir), window_days, threshold_count)


def amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions outside their type's interquartile-range fences (exact quartiles)."""
    return detection.amount_anomalies(read_txns(spark, tables_dir))


def amount_anomalies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interquartile-range outliers with sketch quartiles, for very large types."""
    return detection.amount_anomalies_approx(read_txns(spark, tables_dir))


def anomaly_rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many amount outliers there are and how many the upstream rules flagged."""
    return detection.anomaly_rule_overlap(detection.amount_anomalies(read_txns(spark, tables_dir)))


def cash_amount_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash transactions counted and summed per amount band."""
    return detection.cash_amount_bands(read_txns(spark, tables_dir))


def structuring_zone_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash transactions in the structuring zone, 9,500 up to 10,000."""
    return detection.structuring_zone_count(read_txns(spark, tables_dir))


def velocity_alerts(
    spark: SparkSession,
    tables_dir: str,
    window_days: int = config.VELOCITY_WINDOW_DAYS,
    threshold_count: int = config.VELOCITY_THRESHOLD_COUNT,
) -> DataFrame:
    """One alert per customer-day whose seven-day rolling count reached the threshold."""
    return velocity.velocity_alerts(read_txns(spark, tables_dir), window_days, threshold_count)
