"""Service lookups and searches over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amlwatch import config
from amlwatch.operators import search
from amlwatch.sources.tables import read_alerts, read_customers, read_txns


def filter_transactions(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Transactions passing the monitor's optional filters."""
    return search.filter_transactions(read_txns(spark, tables_dir), **filters)


def page_transactions(
    spark: SparkSession, tables_dir: str, page: int = 0, size: int = config.DEFAULT_TXN_PAGE_SIZE, **filters
) -> DataFrame:
    """One page of the transaction list with totals."""
    return search.page_transactions(read_txns(spark, tables_dir), page, size, **filters)


def search_alerts(
    spark: SparkSession,
    tables_dir: str,
    status: str | None = None,
    flag_reason: str | None = None,
    page: int = 0,
    size: int = config.DEFAULT_ALERT_PAGE_SIZE,
) -> DataFrame:
    """One page of alerts filtered by status and flag reason."""
    return search.search_alerts(read_alerts(spark, tables_dir), status, flag_reason, page, size)


def lookup_transactions(spark: SparkSession, tables_dir: str, ids) -> DataFrame:
    """Every delivered row of the given transaction ids."""
    return search.lookup_transactions(read_txns(spark, tables_dir), ids)


def lookup_customers(spark: SparkSession, tables_dir: str, ids) -> DataFrame:
    """Customer records of the given ids, one per customer."""
    return search.lookup_customers(read_customers(spark, tables_dir), ids)
