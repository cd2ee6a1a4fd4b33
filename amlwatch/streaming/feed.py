"""The transaction feed as a stream of Parquet files with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amlwatch import schemas


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` matching ``file_glob``.

    The schema is declared, never inferred, so a new file cannot change it.
    """
    reader = spark.readStream.schema(schemas.TXNS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)
