"""Loading jobs: the transaction feed, the regulator's cash reports and the alert queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.operators import detection, loading
from amlwatch.session import join_path, new_work_dir
from amlwatch.sources.tables import read_alerts, read_customers, read_txns
from amlwatch.sources.versions import read_version, write_version


def transaction_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed: one current record per transaction, bad records in a quarantine table.

    Writes ``transactions`` and ``quarantine`` under ``out_dir``, replacing an
    earlier load.  Fails unless every row read was loaded, superseded or
    quarantined.
    """
    out_dir = out_dir or new_work_dir(spark, "transaction_load")
    loaded_path, quarantine_path = join_path(out_dir, "transactions"), join_path(out_dir, "quarantine")
    txns = read_txns(spark, tables_dir)
    checked = txns.withColumn("failed_checks", loading.failed_checks())
    checked.where(F.size("failed_checks") > 0).write.mode("overwrite").parquet(quarantine_path)
    accepted = checked.where(F.size("failed_checks") == 0).drop("failed_checks")
    loading.current_transactions(accepted).write.mode("overwrite").parquet(loaded_path)
    loaded = spark.read.parquet(loaded_path)
    kept = loaded.agg(F.coalesce(F.sum(F.col("superseded") + 1), F.lit(0))).first()[0]
    rejected, delivered = spark.read.parquet(quarantine_path).count(), txns.count()
    if delivered != kept + rejected:
        raise RuntimeError(f"{delivered} rows read, but {kept} loaded or superseded and {rejected} rejected")
    return loaded.drop("superseded")


def large_cash_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report every current cash transaction at or above the reporting threshold.

    Writes ``cash_reports``, and ``cash_repairs`` with the quarantined cash
    records of such amounts, which may have to be reported once repaired.
    """
    out_dir = out_dir or new_work_dir(spark, "large_cash_reports")
    loaded = transaction_load(spark, tables_dir, out_dir)
    reports_path = join_path(out_dir, "cash_reports")
    loading.large_cash_reports(loaded, read_customers(spark, tables_dir)).write.mode("overwrite").parquet(reports_path)
    quarantine = spark.read.parquet(join_path(out_dir, "quarantine"))
    quarantine.where(loading.reportable_cash()).write.mode("overwrite").parquet(join_path(out_dir, "cash_repairs"))
    return spark.read.parquet(reports_path)


def transaction_merge(spark: SparkSession, delivery: DataFrame, store_dir: str) -> DataFrame:
    """Merge a delivery of feed rows into the transactions of ``store_dir``, and return what it changed.

    The merged table replaces the earlier one, and the delivery's bad records
    are added to the quarantine.  Fails unless the merged table holds the
    earlier transactions and the added ones.
    """
    path = join_path(store_dir, "transactions")
    version, earlier = read_version(spark, path)
    checked = delivery.withColumn("failed_checks", loading.failed_checks())
    rejected = checked.where(F.size("failed_checks") > 0)
    rejected.write.mode("overwrite").parquet(join_path(store_dir, f"quarantine/delivery={version + 1}"))
    accepted = checked.where(F.size("failed_checks") == 0).drop("failed_checks")
    write_version(loading.merge_transactions(earlier, accepted), path, version + 1)
    _, merged = read_version(spark, path)
    if merged is None:
        merged = loading.merge_transactions(None, accepted)
    before, (after, added) = earlier.count() if earlier is not None else 0, merged.agg(F.count(F.lit(1)), F.count_if("added")).first()
    if after != before + added:
        raise RuntimeError(f"{after} merged transactions, but {before} earlier and {added} added ones")
    return loading.merge_changes(merged)


def merged_transactions(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The transactions merged so far in standard form, as ``transaction_load`` gives them."""
    _, merged = read_version(spark, join_path(store_dir, "transactions"))
    return None if merged is None else merged.drop("superseded", "added", "before").withColumns(loading.standard_values())


def alert_queue_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the alert queue in ``out_dir`` up to date; its next version replaces the earlier one.

    The first run starts from the alerts table, later ones from the queue and the alerts exported since.
    """
    path = join_path(out_dir or new_work_dir(spark, "alert_queue_update"), "alert_queue")
    alerts = read_alerts(spark, tables_dir)
    version, queue = read_version(spark, path)
    if queue is not None:
        alerts = queue.select(alerts.columns).unionByName(alerts.join(queue, "alert_id", "left_anti"))
    opened = detection.derive_alerts(read_txns(spark, tables_dir))
    dispositions = spark.read.parquet(join_path(tables_dir, "dispositions.parquet"))
    write_version(loading.update_alert_queue(alerts, opened, dispositions), path, version + 1)
    _, updated = read_version(spark, path)
    return updated if updated is not None else loading.update_alert_queue(alerts, opened, dispositions)
