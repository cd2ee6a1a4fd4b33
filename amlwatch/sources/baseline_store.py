"""Persisting a monitoring baseline as a JSON record."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from amlwatch import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def save_baseline(baseline: DataFrame, path: str) -> None:
    """Store the one-row baseline at ``path``, replacing an earlier one."""
    baseline.coalesce(1).write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def load_baseline(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored baseline, or None when none was ever stored at ``path``."""
    try:
        return spark.read.schema(schemas.BASELINE).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    except AnalysisException as exc:
        if (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
            return None
        raise
