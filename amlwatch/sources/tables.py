"""The monitoring tables, read with their declared schemas."""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from amlwatch import schemas


class Tables(NamedTuple):
    customers: DataFrame
    txns: DataFrame
    alerts: DataFrame


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table (``customers``, ``txns`` or ``alerts``) from ``<dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customers")


def read_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txns")


def read_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alerts")


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(
        read_customers(spark, tables_dir),
        read_txns(spark, tables_dir),
        read_alerts(spark, tables_dir),
    )
