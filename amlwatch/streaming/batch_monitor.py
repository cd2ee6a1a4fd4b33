"""The batch monitor run continuously on the feed, one report per load day.

A load day is all rows whose ``loaded_at`` falls on one UTC calendar day,
however the stream delivers them.  Each micro-batch is reduced to a few counts
for each day, which are added to those of earlier batches, so every row is read
once however many pieces a day arrives in.  Which transaction ids are new on
their day is known from the stream's own state, kept on disk.

The added-up counts are a small table that each batch replaces by its next
version.  Nothing piles up, and a batch repeated after a failure starts from the
same counts and writes the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from amlwatch.functions.columns import utc_date
from amlwatch.operators.drift import DECILES, amount_counts, report_of_counts, run_monitoring
from amlwatch.operators.quality import row_counts
from amlwatch.session import join_path, new_work_dir
from amlwatch.sources.baseline_store import load_baseline, save_baseline
from amlwatch.sources.versions import read_version, write_version
from amlwatch.streaming.feed import read_feed_stream
from amlwatch.streaming.state import state_on_disk

REPORT_COLUMNS = (
    "load_date",
    "total_records",
    "quality_passed",
    "quality_score",
    "critical_alerts",
    "warning_alerts",
    "healthy",
)


def daily_reports(rows: DataFrame, baseline: DataFrame | None) -> DataFrame:
    """Monitor reports per load day of a batch DataFrame of feed rows."""
    dated = rows if "load_date" in rows.columns else rows.withColumn("load_date", utc_date("loaded_at"))
    report, _ = run_monitoring(dated, baseline, by=["load_date"])
    return report.select(*REPORT_COLUMNS)


def _add_counts(spark: SparkSession, baseline: DataFrame | None, work_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = row_counts(~F.col("new_id"))
        if baseline is not None:
            batch, drift_counts = amount_counts(batch, baseline.select(F.struct(*baseline.columns)).scalar())
            counts += drift_counts
        part = batch.groupBy("load_date").agg(*counts, F.count_if("new_id").alias("distinct_ids"))
        _, earlier = read_version(spark, join_path(work_dir, "counts"), before=batch_id)
        both = part if earlier is None else part.unionByName(earlier)
        bins = len(DECILES) + 1
        added = {
            c: F.array(*[F.sum(F.col(c)[k]) for k in range(bins)]) if c == "_c" else F.sum(c).cast(part.schema[c].dataType)
            for c in part.columns if c != "load_date"
        }
        total = both.groupBy("load_date").agg(*[value.alias(c) for c, value in added.items()])
        # The sums are shuffled into one file: with coalesce(1), the task that writes it would also add up every partition.
        write_version(total.repartition(1), join_path(work_dir, "counts"), batch_id)

    return handle


def start_batch_monitor(
    spark: SparkSession,
    source_dir: str,
    baseline: DataFrame | None,
    work_dir: str,
    file_glob: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the monitor, or resume the one that ``work_dir`` belongs to.

    The baseline is stored at the first start and holds for all reports of the
    folder; another baseline needs another folder.
    """
    if baseline is not None:
        path = join_path(work_dir, "baseline")
        if load_baseline(spark, path) is None:
            save_baseline(baseline, path)
        baseline = load_baseline(spark, path)
    feed = read_feed_stream(spark, source_dir, file_glob, max_files_per_trigger).withColumn("load_date", utc_date("loaded_at"))
    # Each id of a day comes out once more, in a row of its own.
    ids = feed.select("load_date", "transaction_id").where("transaction_id IS NOT NULL").dropDuplicates(["load_date", "transaction_id"])
    marked = feed.withColumn("new_id", F.lit(False)).unionByName(ids.withColumn("new_id", F.lit(True)), allowMissingColumns=True)
    writer = marked.writeStream.foreachBatch(_add_counts(spark, baseline, work_dir)).option("checkpointLocation", join_path(work_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return writer.start()


def read_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    """One report per load day, over all rows that have arrived."""
    _, counts = read_version(spark, join_path(work_dir, "counts"))
    if counts is None:
        raise ValueError(f"no batch has been monitored in {work_dir}")
    report, _ = report_of_counts(counts, load_baseline(spark, join_path(work_dir, "baseline")), ["load_date"])
    return report.select(*REPORT_COLUMNS)


def stream_batch_monitor(
    spark: SparkSession, tables_dir: str, baseline: DataFrame | None, work_dir: str | None = None
) -> DataFrame:
    """Run the monitor over the transaction files until caught up; return the day reports."""
    work_dir = work_dir or new_work_dir(spark, "stream_batch_monitor")
    q = start_batch_monitor(spark, join_path(tables_dir, "txns*.parquet"), baseline, work_dir)
    q.awaitTermination()
    return read_reports(spark, work_dir)
