"""Jobs behind the bank's filings: split cash, suspicious transactions and the rules' outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amlwatch.operators import filings
from amlwatch.plans.loading import alert_queue_update, transaction_load
from amlwatch.plans.risk import customer_risk_score
from amlwatch.session import join_path, new_work_dir
from amlwatch.sources.tables import read_customers


def split_cash_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers whose smaller cash transactions of one day reach the reporting threshold together."""
    return filings.split_cash_reports(transaction_load(spark, tables_dir, out_dir))


def suspicious_transaction_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the alert queue up to date and write ``suspicious_transactions``, one report per customer."""
    out_dir = out_dir or new_work_dir(spark, "suspicious_transaction_reports")
    queue, loaded = alert_queue_update(spark, tables_dir, out_dir), transaction_load(spark, tables_dir, out_dir)
    reports = filings.suspicious_transaction_reports(
        queue, loaded, read_customers(spark, tables_dir), customer_risk_score(spark, tables_dir)
    )
    path = join_path(out_dir, "suspicious_transactions")
    reports.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rule_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge the detection rules by the analysts' latest decisions."""
    dispositions = spark.read.parquet(join_path(tables_dir, "dispositions.parquet"))
    return filings.rule_outcomes(transaction_load(spark, tables_dir, out_dir), dispositions)
