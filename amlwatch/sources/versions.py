"""Tables that are replaced by their own next version.

A table's folder holds two parts that take turns.  A new version replaces the
older one of them, so the version it was made from stays readable until the new
one is complete, and a job that stops halfway leaves the last good version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.session import join_path

VERSION = "_version"


def read_version(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, DataFrame | None]:
    """Number and rows of the latest version, or of the latest one under ``before``; (-1, None) without one.

    A version without rows counts as none.
    """
    latest, found = -1, None
    for part in ("part-0", "part-1"):
        try:
            rows = spark.read.parquet(join_path(path, part))
            version = rows.select(VERSION).first()
        except AnalysisException as exc:  # not written yet, or being replaced when a job stopped
            if not (exc.getCondition() or "").startswith(("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")):
                raise
            continue
        if version and version[0] > latest and (before is None or version[0] < before):
            latest, found = version[0], rows.drop(VERSION)
    return latest, found


def write_version(rows: DataFrame, path: str, version: int) -> None:
    """Store ``rows`` as the given version, one above that which they were made from."""
    rows.withColumn(VERSION, F.lit(version).cast("long")).write.mode("overwrite").parquet(join_path(path, f"part-{version % 2}"))
