"""Headered CSV exports with declared schemas.

Writers keep text exactly as it is (no trimming of leading or trailing
blanks) and timestamps with microseconds; readers never infer a type.  An
empty field reads as null in every column.  The transaction date is read as
text and then parsed strictly, so an unparseable date becomes null instead
of failing the read or being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amlwatch import schemas
from amlwatch.functions.columns import strict_date

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

#: About 100 MB of transactions.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a headered CSV folder, replacing any earlier output at ``path``.

    Texts may hold line breaks, so that one task has to read a whole file.
    Files are therefore limited to ``rows_per_file`` rows.

    Null is an empty field and an empty string is a quoted ``""``, so a
    standard CSV reader gets every row back as it was written.
    """
    df.write.mode("overwrite").options(**_COMMON, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with ``schema``; empty fields are null."""
    df = spark.read.options(**_COMMON, mode="PERMISSIVE", enforceSchema="false", multiLine="true").schema(schema).csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in df.columns]
    )


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Transactions with a typed date (strict ``yyyy-MM-dd``, else null), amount and flag."""
    raw = read_csv(spark, path, schemas.TXNS)
    return raw.withColumn("transaction_date", strict_date("transaction_date"))


def read_transactions_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Transactions with the booking date kept as delivered text."""
    return read_csv(spark, path, schemas.TXNS)


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.CUSTOMERS)


def read_alerts_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.ALERTS)


def read_risk_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.RISK_SCORES)
