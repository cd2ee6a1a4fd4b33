"""The five compliance reports, written as Spark SQL.

Each report is a ``.sql`` file in ``amlwatch/sql`` whose table names are
placeholders (``{customers}``, ``{transactions}``, ``{alerts}``).  The
functions here bind DataFrames to them, so a report runs over any input; the
report suite binds the registered SQL views instead.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

REPORT_NAMES = (
    "structuring_suspects",
    "high_risk_jurisdiction",
    "alert_aging",
    "pep_exposure",
    "monthly_trend",
)


@cache
def report_sql(name: str) -> str:
    """SQL text of a report, with ``{table}`` placeholders."""
    if name not in REPORT_NAMES:
        raise KeyError(f"unknown report {name!r}")
    return resources.files("amlwatch.sql").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_report(spark: SparkSession, name: str, **tables: DataFrame) -> DataFrame:
    """Run one report with the given DataFrames bound to its table names."""
    return spark.sql(report_sql(name), **tables)


def structuring_suspects(customers: DataFrame, txns: DataFrame) -> DataFrame:
    return run_report(txns.sparkSession, "structuring_suspects", customers=customers, transactions=txns)


def high_risk_jurisdiction(customers: DataFrame, txns: DataFrame) -> DataFrame:
    return run_report(txns.sparkSession, "high_risk_jurisdiction", customers=customers, transactions=txns)


def alert_aging(alerts: DataFrame) -> DataFrame:
    return run_report(alerts.sparkSession, "alert_aging", alerts=alerts)


def pep_exposure(customers: DataFrame, txns: DataFrame) -> DataFrame:
    return run_report(txns.sparkSession, "pep_exposure", customers=customers, transactions=txns)


def monthly_trend(txns: DataFrame) -> DataFrame:
    return run_report(txns.sparkSession, "monthly_trend", transactions=txns)


VIEW_NAMES = ("customers", "transactions", "alerts")


def register_views(customers: DataFrame, txns: DataFrame, alerts: DataFrame) -> None:
    """Expose the three tables to SQL as temporary views ``customers``, ``transactions``, ``alerts``."""
    customers.createOrReplaceTempView("customers")
    txns.createOrReplaceTempView("transactions")
    alerts.createOrReplaceTempView("alerts")
