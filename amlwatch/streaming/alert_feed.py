"""Streaming alert feed: flag rows as they arrive and append one alert per flagged row.

The file sink commits each micro-batch through its metadata log, together
with the source offsets in the checkpoint, so after any stop or failure the
query resumes where it left off and no alert is lost or written twice.
Readers of the output see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from amlwatch.functions.columns import strict_date
from amlwatch.operators.detection import flag_transactions
from amlwatch.session import join_path, new_work_dir
from amlwatch.streaming.feed import read_feed_stream


def alert_rows(feed: DataFrame) -> DataFrame:
    """Alert rows of a (streaming or batch) transaction DataFrame; stateless."""
    flagged = flag_transactions(feed).where("is_flagged")
    return flagged.select(
        "transaction_id",
        "customer_id",
        strict_date("transaction_date").alias("alert_date"),
        "flag_reason",
        "amount_cad",
        "loaded_at",
    )


def start_alert_feed(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    feed = read_feed_stream(spark, source_dir, file_glob, max_files_per_trigger)
    writer = (
        alert_rows(feed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out_path)


def stream_alert_feed(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the alert feed over the transaction files until caught up; return its output."""
    work_dir = work_dir or new_work_dir(spark, "stream_alert_feed")
    out = join_path(work_dir, "alerts")
    q = start_alert_feed(spark, join_path(tables_dir, "txns*.parquet"), out, join_path(work_dir, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out)
