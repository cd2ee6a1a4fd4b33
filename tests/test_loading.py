"""Feed loading, cash reports and the alert queue on small rows and on whole tables."""

from __future__ import annotations

import datetime as dt
import os

from frames import txn, txns
from helpers import duck_con, rows_of
from pyspark.sql import Row
from pyspark.sql import functions as F

from amlwatch.operators import detection, loading
from amlwatch.plans import loading as jobs
from amlwatch.sources.tables import read_txns

LATER = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def test_checks_versions_and_spelling(spark):
    rows = [
        txn("A", amount="9000.00"), txn("A", amount="12000.00", ttype=" cash deposit ", reason="", loaded=LATER),
        txn("B", amount="10000.00"), txn("B", amount="10000.00"), txn("C", amount="-1.00", ttype=None, date="2024-02-30"),
        txn("D", amount=None), txn("E", ttype="Barter"),
    ]
    checked = txns(spark, rows).withColumn("failed", loading.failed_checks())
    failed = {r.transaction_id: r.failed for r in checked.collect()}
    assert failed["C"] == ["amount_not_positive", "type_missing", "date_invalid"] and failed["D"] == ["amount_not_positive"]
    current = loading.current_transactions(checked.where("size(failed) = 0").drop("failed"))
    got = {r.transaction_id: (float(r.amount_cad), r.transaction_type, r.flag_reason, r.superseded) for r in current.collect()}
    assert got == {"A": (12000.0, "Cash Deposit", None, 1), "B": (10000.0, "Cash Deposit", None, 1), "E": (100.0, "Barter", None, 0)}
    customers = spark.createDataFrame([], "customer_id string, segment string, country_of_origin string, is_pep boolean, risk_rating string")
    reports = loading.large_cash_reports(current, customers).collect()
    assert {(r.transaction_id, r.customer_known) for r in reports} == {("A", False), ("B", False)}


def test_queue_takes_the_latest_decision_and_is_stable(spark):
    opened = detection.derive_alerts(txns(spark, [txn("A", flagged=True), txn("B", flagged=True), txn("C", flagged=True)]))
    alerts = opened.where("transaction_id = 'A'")
    early = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    decisions = spark.createDataFrame(
        [("A", "Escalated to FINTRAC", "AN-1", early), ("A", "Closed - No Action", None, LATER), ("A", None, "AN-9", LATER),
         ("B", "Closed - No Action", "AN-1", early), ("B", "Under Review", "AN-2", early), ("X", "Under Review", "AN-2", early)],
        "transaction_id string, status string, assigned_to string, decided_at timestamp",
    )
    queue = loading.update_alert_queue(alerts.union(alerts), opened, decisions)
    want = {("A", "Closed - No Action", None, False), ("B", "Under Review", "AN-2", True), ("C", "Under Review", None, True)}
    assert {(r.transaction_id, r.status, r.assigned_to, r.is_new) for r in queue.collect()} == want and queue.count() == 3
    again = loading.update_alert_queue(queue, opened, decisions.union(decisions))
    assert sorted(map(str, again.drop("is_new").collect())) == sorted(map(str, queue.drop("is_new").collect()))
    assert again.where("is_new").count() == 0


def test_jobs_over_whole_tables(spark, sf001, workdir):
    con = duck_con(sf001)
    good = "amount_cad > 0 AND transaction_type IS NOT NULL AND regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2}') AND try_cast(transaction_date AS date) IS NOT NULL"
    want = con.sql(f"SELECT count(DISTINCT transaction_id) FROM txns WHERE {good}").fetchall()[0][0]
    reports = jobs.large_cash_reports(spark, sf001, workdir)
    assert spark.read.parquet(os.path.join(workdir, "transactions")).count() == want
    cash = con.sql(
        f"SELECT count(*) FROM (SELECT * FROM txns WHERE {good} QUALIFY row_number() OVER (PARTITION BY transaction_id"
        " ORDER BY loaded_at DESC, amount_cad DESC) = 1)"
        " WHERE lower(trim(transaction_type)) IN ('cash deposit', 'cash withdrawal') AND amount_cad >= 10000"
    ).fetchall()[0][0]
    assert reports.count() == cash > 0
    queue = jobs.alert_queue_update(spark, sf001, workdir)
    alerts, missing = con.sql(
        "SELECT (SELECT count(DISTINCT alert_id) FROM alerts), (SELECT count(DISTINCT transaction_id) FROM txns"
        " WHERE is_flagged AND transaction_id NOT IN (SELECT transaction_id FROM alerts))"
    ).fetchall()[0]
    assert queue.count() == alerts + missing and queue.where("is_new").count() == missing


def test_deliveries_merged_one_by_one_equal_one_load(spark, sf001, workdir):
    table = read_txns(spark, sf001)
    whole = jobs.transaction_load(spark, sf001, f"{workdir}/load")
    changes = []
    for first, end in (("2024-01-01", "2024-05-01"), ("2024-05-01", "2024-11-01"), ("2024-11-01", "2030-01-01"), ("2024-11-01", "2030-01-01")):
        delivery = table.where(F.col("loaded_at").between(F.lit(first).cast("timestamp"), F.expr(f"timestamp '{end}' - interval 1 microsecond")))
        changes.append(jobs.transaction_merge(spark, delivery, f"{workdir}/store").collect())
    assert rows_of(jobs.merged_transactions(spark, f"{workdir}/store").select(whole.columns)) == rows_of(whole)
    assert {r.change for r in changes[0]} == {"added"} and {r.change for r in changes[2]} == {"added", "corrected", "resent"}
    assert changes[3] == []
    assert sum(r.change == "added" for rows in changes for r in rows) == whole.count()


def test_kinds_of_change(spark, workdir):
    first = [txn("A"), txn("B", ttype="POS"), txn("C", amount="5.00"), txn("D")]
    second = [
        txn("A", loaded=LATER), txn("B", ttype="pos ", loaded=LATER), txn("C", amount="6.00", channel=None, loaded=LATER),
        txn("D", amount="-1.00", loaded=LATER), txn("E", loaded=LATER),
    ]
    jobs.transaction_merge(spark, txns(spark, first), workdir)
    got = {r.transaction_id: (r.change, r.changed_columns, r.old_amount_cad and float(r.old_amount_cad)) for r in jobs.transaction_merge(spark, txns(spark, second), workdir).collect()}
    assert got == {
        "A": ("resent", [], 100.0), "B": ("resent", [], 100.0), "C": ("corrected", ["channel", "amount_cad"], 5.0), "E": ("added", None, None),
    }
    assert spark.read.parquet(f"{workdir}/quarantine").count() == 1
    assert jobs.transaction_merge(spark, txns(spark, []), workdir).count() == 0


def test_queue_is_replaced_by_its_next_version(spark, sf001, workdir):
    first = jobs.alert_queue_update(spark, sf001, workdir).collect()
    again = jobs.alert_queue_update(spark, sf001, workdir)
    assert not again.where("is_new").count()
    assert sorted(map(str, again.drop("is_new").collect())) == sorted(str(Row(**{k: v for k, v in r.asDict().items() if k != "is_new"})) for r in first)
