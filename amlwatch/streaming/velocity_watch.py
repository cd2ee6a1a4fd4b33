"""Velocity alerts on the feed as it streams in.

The stream's state holds one row per customer and period of a few windows: how
many dated rows each day of the period has, and each of the days before it that
its first windows reach back to.  A row near the end of a period therefore counts
in the next one too.  These are plain sums, in whatever order rows arrive: rows
are summed in each task before they are shuffled, which splits up a very active
customer, and a late row raises the counts of the days after its date as well.
The state lies on disk and never expires, since no row is too late to count.

Each micro-batch writes the alerts of the periods that it touched to a folder of its own.  A
batch repeated after a failure starts from the same sums and replaces its folder
by the same rows.  Counts only rise, so the greatest one of an alert is its
latest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amlwatch import config
from amlwatch.functions.columns import strict_date
from amlwatch.session import join_path, new_work_dir
from amlwatch.streaming.feed import read_feed_stream
from amlwatch.streaming.state import state_on_disk

#: Every so many batches, one folder takes over all alerts so far.  Readers skip the older folders, which may be deleted.
BATCHES_PER_SUMMARY = 100
#: Length of a period in windows.  Longer ones need fewer rows of state, but wider ones.
WINDOWS_PER_PERIOD = 4
STORED = "customer_id string, alert_date date, window_count long, batch long"


def window_counts(feed: DataFrame, window_days: int = config.VELOCITY_WINDOW_DAYS) -> DataFrame:
    """Per customer and day with dated rows, those of the window that ends there; for streams and tables."""
    span, before = WINDOWS_PER_PERIOD * window_days, window_days - 1
    day = F.unix_date("_date")
    first, last = F.floor(day / span), F.floor((day + before) / span)
    dated = feed.select("customer_id", strict_date("transaction_date").alias("_date")).where("_date IS NOT NULL")
    reached = dated.select(
        "customer_id", day.alias("_day"), F.explode(F.when(first == last, F.array(first)).otherwise(F.array(first, last))).alias("_period")
    )
    place = F.col("_day") - F.col("_period") * span + before
    summed = reached.groupBy("customer_id", "_period").agg(*[F.count_if(place == k).alias(f"_{k}") for k in range(before + span)])
    days = summed.select(
        "customer_id", "_period", F.array(*[f"_{k}" for k in range(before + span)]).alias("_rows"),
        F.explode(F.array(*[F.lit(k) for k in range(span)])).alias("_k"),
    )
    return days.where(F.col("_rows")[F.col("_k") + before] > 0).select(
        "customer_id",
        F.date_from_unix_date((F.col("_period") * span + F.col("_k")).cast("int")).alias("alert_date"),
        sum((F.col("_rows")[F.col("_k") + i] for i in range(1, window_days)), F.col("_rows")[F.col("_k")]).alias("window_count"),
    )


def read_velocity_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per alert raised so far, with its latest count."""
    try:
        stored = spark.read.schema(STORED).parquet(join_path(work_dir, "alerts"))
    except AnalysisException as exc:  # no batch has ended yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], STORED)
    latest = stored.agg(F.max("batch")).first()[0] or 0
    summary = (latest + 1) // BATCHES_PER_SUMMARY * BATCHES_PER_SUMMARY - 1
    return stored.where(F.col("batch") >= summary).groupBy("customer_id", "alert_date").agg(F.max("window_count").alias("window_count"))


def _store_alerts(spark: SparkSession, work_dir: str):
    def handle(raised: DataFrame, batch_id: int) -> None:
        path = join_path(work_dir, f"alerts/batch={batch_id}")
        if (batch_id + 1) % BATCHES_PER_SUMMARY == 0:
            # Written elsewhere first: a repeated batch cannot read the folder that it replaces.
            summary = join_path(work_dir, "summary")
            raised.unionByName(read_velocity_alerts(spark, work_dir)).groupBy("customer_id", "alert_date").agg(
                F.max("window_count").alias("window_count")
            ).write.mode("overwrite").parquet(summary)
            raised = spark.read.parquet(summary)
        raised.write.mode("overwrite").parquet(path)

    return handle


def start_velocity_watch(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    window_days: int = config.VELOCITY_WINDOW_DAYS,
    threshold_count: int = config.VELOCITY_THRESHOLD_COUNT,
) -> StreamingQuery:
    """Start the watch, or resume the one that ``work_dir`` belongs to.

    The window and the threshold hold for a folder; other ones need another folder.
    """
    counts = window_counts(read_feed_stream(spark, source_dir, file_glob, max_files_per_trigger), window_days)
    writer = (
        counts.where(F.col("window_count") >= threshold_count)
        .writeStream.outputMode("update")
        .foreachBatch(_store_alerts(spark, work_dir))
        .option("checkpointLocation", join_path(work_dir, "checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


def stream_velocity_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Watch the transaction files until caught up; return one alert per customer and day."""
    work_dir = work_dir or new_work_dir(spark, "stream_velocity_alerts")
    start_velocity_watch(spark, join_path(tables_dir, "txns*.parquet"), work_dir).awaitTermination()
    return read_velocity_alerts(spark, work_dir)
