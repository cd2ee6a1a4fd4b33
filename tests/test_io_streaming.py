"""Round trips of the readers and writers, and restarts of the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F
from amlwatch.sources import csv as csv_io
from amlwatch.sources import json as json_io
from amlwatch.sources.tables import read_alerts, read_txns
from amlwatch.sources.versions import write_version
from amlwatch.streaming import alert_feed, batch_monitor
from frames import txn, txns
from helpers import rows_of

CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def test_csv_keeps_text_and_types(spark, workdir):
    rows = [
        txn("T1", date=" 2024-01-02", ttype="POS ", country="  Panama"),
        txn("T2", date="2024-02-30", amount=None, reason=""),
        txn("T3", date="2024-03-04", ttype=None, flagged=True, reason="STRUCTURING"),
    ]
    path = os.path.join(workdir, "csv")
    csv_io.write_csv(txns(spark, rows), path)
    got = {r.transaction_id: r for r in csv_io.read_transactions_csv(spark, path).collect()}
    assert got["T1"].transaction_type == "POS " and got["T1"].counterparty_country == "  Panama"
    assert got["T1"].transaction_date is None and got["T2"].transaction_date is None
    assert got["T3"].transaction_date == dt.date(2024, 3, 4) and got["T3"].transaction_type is None
    assert got["T2"].amount_cad is None and got["T2"].flag_reason is None
    assert got["T1"].loaded_at == rows[0][9].replace(tzinfo=None)


def test_csv_round_trip_of_feed(spark, sf001, workdir):
    tx = read_txns(spark, sf001)
    path = os.path.join(workdir, "feed")
    csv_io.write_csv(tx, path)
    back = csv_io.read_transactions_csv_raw(spark, path)
    want = tx.select([F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in tx.dtypes])
    assert rows_of(back) == rows_of(want)


def test_json_arrays_round_trip(spark, sf001, workdir):
    al = read_alerts(spark, sf001)
    path = os.path.join(workdir, "json")
    json_io.write_json_arrays(al.repartition(5), path)
    first = sorted(p for p in os.listdir(path) if p.startswith("part-"))[0]
    assert open(os.path.join(path, first)).read(1) == "["
    assert rows_of(json_io.read_alerts_json(spark, path)) == rows_of(al)


def test_json_arrays_missing_and_extra_keys(spark, workdir):
    path = os.path.join(workdir, "arr")
    os.makedirs(path)
    with open(os.path.join(path, "a.json"), "w") as fh:
        # made-up alert records for the test
        fh.write('[{"alert_id": "A1", "amount_cad": 10.50, "alert_date": "2024-01-02", "extra": 1},\n'
                 ' {"alert_id": "A2", "status": null}]')
    got = {r.alert_id: r for r in json_io.read_alerts_json(spark, path).collect()}
    assert str(got["A1"].amount_cad) == "10.50" and got["A1"].alert_date == dt.date(2024, 1, 2)
    assert got["A2"].status is None and got["A2"].amount_cad is None


def _split_feed(spark, sf001, folder, pieces=4):
    """Copy the feed into several files ordered by load time, as a feed would arrive."""
    tx = read_txns(spark, sf001).withColumn("_k", F.ntile(pieces).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("loaded_at", "transaction_id")))
    for k in range(1, pieces + 1):
        tx.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(os.path.join(folder, f"staging-{k}"))
    return tx.drop("_k")


def _move_piece(folder, k, dest):
    src = os.path.join(folder, f"staging-{k}")
    part = next(p for p in os.listdir(src) if p.endswith(".parquet"))
    shutil.copy(os.path.join(src, part), os.path.join(dest, f"txns-{k}.parquet"))


def test_alert_feed_exactly_once_across_restarts(spark, sf001, workdir):
    src, pieces = os.path.join(workdir, "src"), os.path.join(workdir, "pieces")
    os.makedirs(src)
    full = _split_feed(spark, sf001, pieces)
    out, ckpt = os.path.join(workdir, "out"), os.path.join(workdir, "ckpt")
    for k in (1, 2):
        _move_piece(pieces, k, src)
    alert_feed.start_alert_feed(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for k in (3, 4):
        _move_piece(pieces, k, src)
    alert_feed.start_alert_feed(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    alert_feed.start_alert_feed(spark, src, out, ckpt).awaitTermination()
    assert rows_of(spark.read.parquet(out)) == rows_of(alert_feed.alert_rows(full))


def test_json_arrays_round_trip_of_transactions_and_customers(spark, sf001, workdir):
    from amlwatch.sources.tables import read_customers

    tx, cu = read_txns(spark, sf001), read_customers(spark, sf001)
    json_io.write_json_arrays(tx.repartition(3), os.path.join(workdir, "t"))
    json_io.write_json_arrays(cu.repartition(2), os.path.join(workdir, "c"))
    assert rows_of(json_io.read_transactions_json(spark, os.path.join(workdir, "t"))) == rows_of(tx)
    assert rows_of(json_io.read_customers_json(spark, os.path.join(workdir, "c"))) == rows_of(cu)


def test_register_views(spark, sf001):
    from amlwatch.operators.reports import register_views
    from amlwatch.sources.tables import load_tables

    t = load_tables(spark, sf001)
    register_views(t.customers, t.txns, t.alerts)
    assert spark.sql("SELECT count(*) AS n FROM transactions").collect()[0].n == t.txns.count()


def test_streams_read_a_table_of_part_files(spark, sf001, workdir):
    txns = spark.read.parquet(f"{sf001}/txns.parquet")
    txns.repartition(3).write.parquet(f"{workdir}/txns.parquet")
    alerts = alert_feed.stream_alert_feed(spark, workdir, f"{workdir}/alerts")
    assert alerts.count() == alert_feed.stream_alert_feed(spark, sf001, f"{workdir}/single").count() > 0
    reports = batch_monitor.stream_batch_monitor(spark, workdir, None, f"{workdir}/monitor")
    assert reports.agg({"total_records": "sum"}).first()[0] == txns.count()


def test_csv_keeps_line_breaks_inside_texts(spark, workdir):
    # Made-up texts that a CSV file has to quote.
    rows = [(1, "a\nb"), (2, 'say "x"'), (3, "back\\slash"), (4, None), (5, "plain, comma")]
    df = spark.createDataFrame(rows, "id int, t string")
    csv_io.write_csv(df, f"{workdir}/texts")
    assert sorted(csv_io.read_csv(spark, f"{workdir}/texts", df.schema).collect(), key=str) == sorted(df.collect(), key=str)


def test_no_task_adds_up_the_days_of_all_others(spark, sf001, workdir, monkeypatch):
    plans = []

    def write(rows, path, version):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        write_version(rows, path, version)

    monkeypatch.setattr(batch_monitor, "write_version", write)
    reports = batch_monitor.stream_batch_monitor(spark, sf001, None, f"{workdir}/monitor")
    assert reports.count() > 0 and plans
    # A coalesce would run every partition's sums in the one task that writes.
    assert all("Repartition 1, true" in plan and "Repartition 1, false" not in plan for plan in plans)
