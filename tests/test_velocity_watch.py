"""Velocity alerts on the stream equal those of the whole table, however the rows arrive."""

from __future__ import annotations

import os

from frames import txn, txns
from helpers import rows_of
from pyspark.sql import functions as F

from amlwatch.operators.velocity import velocity_alerts
from amlwatch.sources.tables import read_txns
from amlwatch.streaming import velocity_watch


def wanted(table):
    return rows_of(velocity_alerts(table).select("customer_id", "alert_date", "peak_rolling_count"))


def test_whole_table(spark, sf001, workdir):
    got = velocity_watch.stream_velocity_alerts(spark, sf001, workdir)
    assert got.columns == ["customer_id", "alert_date", "window_count"]
    assert rows_of(got) == wanted(read_txns(spark, sf001)) and got.count() > 0


def test_shuffled_pieces_summaries_stops_and_a_repeated_batch(spark, sf001, workdir, monkeypatch):
    monkeypatch.setattr(velocity_watch, "BATCHES_PER_SUMMARY", 3)
    table = read_txns(spark, sf001).where("customer_id < 'C000000040'")
    source, work = f"{workdir}/txns", f"{workdir}/watch"
    pieces = table.withColumn("_piece", F.pmod(F.xxhash64("transaction_id", "loaded_at"), F.lit(6))).persist()
    for piece in range(6):
        pieces.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.mode("append").parquet(source)
        velocity_watch.start_velocity_watch(spark, source, work).awaitTermination()
        if piece in (2, 4):  # losing the last commit makes the stream repeat its last batch, a summary the first time
            commits = f"{work}/checkpoint/commits"
            last = max((p for p in os.listdir(commits) if p.isdigit()), key=int)
            for name in (last, f".{last}.crc"):
                os.remove(f"{commits}/{name}")
    assert rows_of(velocity_watch.read_velocity_alerts(spark, work)) == wanted(table)
    pieces.unpersist()


def test_late_rows_raise_later_days_and_days_without_rows_give_no_alert(spark, workdir):
    source, work = f"{workdir}/txns", f"{workdir}/watch"
    assert velocity_watch.read_velocity_alerts(spark, work).count() == 0
    first = [txn("A", date="2024-03-07"), txn("B", date="2024-03-04"), txn("C", date="2024-03-04"), txn("D", date=" 2024-03-04"), txn("E", date=None)]
    late = [txn("F", date="2024-03-01"), txn("F", date="2024-03-01"), txn("G", date="2024-02-29")]
    for rows in (first, late):
        txns(spark, rows).coalesce(1).write.mode("append").parquet(source)
        velocity_watch.start_velocity_watch(spark, source, work).awaitTermination()
    got = [(r.customer_id, str(r.alert_date), r.window_count) for r in velocity_watch.read_velocity_alerts(spark, work).collect()]
    assert sorted(got) == [("C1", "2024-03-04", 5), ("C1", "2024-03-07", 5)]


def test_state_has_a_row_for_a_period_not_for_each_day(spark, workdir):
    source = f"{workdir}/txns"
    txns(spark, [txn(f"T{d}", date=f"2024-03-{d:02}") for d in range(1, 29)]).coalesce(1).write.parquet(source)
    query = velocity_watch.start_velocity_watch(spark, source, f"{workdir}/watch")
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 3
    alerts = {str(r.alert_date): r.window_count for r in velocity_watch.read_velocity_alerts(spark, f"{workdir}/watch").collect()}
    assert alerts == {f"2024-03-{d:02}": min(d, 7) for d in range(5, 29)}
