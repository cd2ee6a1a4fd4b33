"""Scores of earlier dates against scoring the rows known then, and escalation scores against outcomes."""

from __future__ import annotations

import datetime as dt

import frames
import numpy as np
import pytest
from pyspark.sql import functions as F

from amlwatch.operators import escalation, risk, risk_history
from amlwatch.plans import escalation as escalation_plan
from amlwatch.sources.tables import load_tables

UTC = dt.timezone.utc
SINCE = dt.date(2024, 1, 1)
CUTOFF = dt.datetime(2024, 10, 1, tzinfo=UTC)


def known_at(tables, day):
    """The customers' scores from the rows that were known on ``day``."""
    moment = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
    txns, alerts = tables.txns.where(F.col("loaded_at") < F.lit(moment)), tables.alerts.where(F.col("alert_date") < F.lit(day))
    return risk.customer_risk_score(tables.customers, txns, alerts).select("customer_id", "composite_risk_score", "risk_tier")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.001")


def test_tier_periods_hold_on_each_day(tables):
    history = risk_history.risk_tier_history(tables.customers, tables.txns, tables.alerts, SINCE).collect()
    periods = {}
    for r in history:
        periods.setdefault(r["customer_id"], []).append(r)
    for rows in periods.values():
        rows.sort(key=lambda r: r["valid_from"])
        assert rows[0]["valid_from"] == SINCE and rows[-1]["valid_to"] is None
        for a, b in zip(rows, rows[1:], strict=False):
            assert a["valid_to"] + dt.timedelta(1) == b["valid_from"] and a["risk_tier"] != b["risk_tier"]
    for day in (SINCE, dt.date(2024, 3, 15), dt.date(2024, 8, 31), dt.date(2025, 6, 1)):
        want = {r["customer_id"]: r["risk_tier"] for r in known_at(tables, day).collect()}
        got = {r["customer_id"]: r["risk_tier"] for r in history if r["valid_from"] <= day and (r["valid_to"] is None or day <= r["valid_to"])}
        assert got == want


def test_drift_equals_scores_of_each_date(tables):
    baseline, dates = dt.date(2024, 7, 1), [dt.date(2024, 8, 1), dt.date(2025, 1, 1)]
    scores = {d: np.array([r[1] for r in known_at(tables, d).collect() if r[1] is not None]) for d in (baseline, *dates)}
    edges = np.quantile(scores[baseline], np.arange(1, 10) / 10)
    shares = {d: np.maximum(np.bincount(np.searchsorted(edges, x, side="right"), minlength=10) / len(x), 0) for d, x in scores.items()}
    shares = {d: np.where(x == 0, 0.0001, x) for d, x in shares.items()}
    found = risk_history.risk_score_drift(tables.customers, tables.txns, tables.alerts, baseline, [baseline, *dates]).collect()
    assert [r["as_of"] for r in found] == [baseline, *dates]
    assert found[0]["psi"] == 0 and found[0]["verdict"] == "stable"
    for r in found:
        x, b = shares[r["as_of"]], shares[baseline]
        assert r["psi"] == pytest.approx(((x - b) * np.log(x / b)).sum(), abs=1e-9)
        assert (r["customers"], r["critical_customers"]) == (len(scores[r["as_of"]]), (scores[r["as_of"]] > 75).sum())
        assert r["avg_score"] == pytest.approx(scores[r["as_of"]].mean())


def test_drift_without_scores(spark):
    unrated = frames.customers(spark, [frames.customer("C1", rating=None)])
    found = risk_history.risk_score_drift(unrated, frames.txns(spark, []), frames.alerts(spark, []), SINCE, [dt.date(2024, 2, 1)]).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 2, 1), 0, None, 0, None, None)]


def test_escalation_scores_rank_outcomes_and_ignore_later_decisions(spark, sf001, workdir):
    found = {r[0]: r[1] for r in escalation_plan.escalation_scores(spark, sf001, CUTOFF, f"{workdir}/a").collect()}
    txns = spark.read.parquet(f"{sf001}/txns.parquet")
    new = txns.groupBy("transaction_id").agg(F.min("loaded_at").alias("first"), F.max("is_flagged").alias("flagged"))
    assert found.keys() == {r[0] for r in new.where(F.col("flagged") & (F.col("first") >= F.lit(CUTOFF))).collect()}
    assert all(0 <= x <= 1 for x in found.values())
    last = {}
    for r in spark.read.parquet(f"{sf001}/dispositions.parquet").orderBy("decided_at").collect():
        last[r["transaction_id"]] = r["status"]
    up, down = (np.array([x for i, x in found.items() if last.get(i) == s]) for s in ("Escalated to FINTRAC", "Closed - No Action"))
    assert len(up) + len(down) > 200
    assert ((up[:, None] > down).mean() + (up[:, None] == down).mean() / 2) > 0.7
    # The same tables without the decisions taken since.
    for name in ("txns", "customers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{workdir}/tables/{name}.parquet")
    decided = spark.read.parquet(f"{sf001}/dispositions.parquet").where(F.col("decided_at") < F.lit(CUTOFF))
    decided.write.parquet(f"{workdir}/tables/dispositions.parquet")
    again = {r[0]: r[1] for r in escalation_plan.escalation_scores(spark, f"{workdir}/tables", CUTOFF, f"{workdir}/b").collect()}
    assert again == pytest.approx(found)
    assert {"escalation_score", "amount_log", "cash"} <= set(spark.read.parquet(f"{workdir}/b/scores").columns)


def test_escalation_model_before_any_decision(spark, workdir):
    # Made-up transactions with missing values and an unknown customer.
    late = dt.datetime(2024, 11, 1, tzinfo=UTC)
    rows = [frames.txn("T1", flagged=True, loaded=late, amount=None, ttype=None, country=None), frames.txn("T2", loaded=late)]
    frames.txns(spark, rows).write.parquet(f"{workdir}/txns.parquet")
    frames.customers(spark, []).write.parquet(f"{workdir}/customers.parquet")
    spark.createDataFrame([], "transaction_id string, status string, assigned_to string, decided_at timestamp").write.parquet(f"{workdir}/dispositions.parquet")
    assert [tuple(r) for r in escalation_plan.escalation_scores(spark, workdir, CUTOFF, f"{workdir}/out").collect()] == [("T1", pytest.approx(0.5))]


def test_drift_spreads_customers_over_the_dates_after_their_totals(tables, monkeypatch):
    plans, checkpointed = [], risk_history.checkpointed
    monkeypatch.setattr(
        risk_history, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or checkpointed(df)
    )
    dates = [dt.date(2024, month, 1) for month in range(8, 13)]
    risk_history.risk_score_drift(tables.customers, tables.txns, tables.alerts, dt.date(2024, 7, 1), dates)
    # The plan begins with its last step.
    assert plans[0].count("Generate explode") == 1 and plans[0].index("Generate explode") < plans[0].index("Window")


def test_escalation_features_shuffle_whole_records_of_flagged_rows_only(tables):
    plan = escalation.flagged_features(tables.txns, tables.customers)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "is_flagged" in line]
    assert sum("EqualTo(is_flagged,true)" not in line for line in scans) == 1


def test_escalation_features_describe_the_latest_flagged_record(spark):
    # Made-up deliveries of one transaction: flagged twice, then sent again without a flag.
    day = [dt.datetime(2024, 3, d, tzinfo=UTC) for d in range(1, 5)]
    rows = [
        frames.txn("T1", loaded=day[0], amount="1.00"), frames.txn("T1", loaded=day[1], flagged=True, amount="9.00"),
        frames.txn("T1", loaded=day[2], flagged=True, amount="3.00"), frames.txn("T1", loaded=day[3], amount="5.00"), frames.txn("T2"),
    ]
    found = escalation.flagged_features(frames.txns(spark, rows), frames.customers(spark, [])).collect()
    assert [(r["transaction_id"], r["amount_log"], r["flagged_this_month_log"]) for r in found] == [
        ("T1", pytest.approx(np.log1p(3)), pytest.approx(np.log1p(1)))
    ]
