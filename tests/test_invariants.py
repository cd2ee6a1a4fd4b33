"""Invariants over the sample tables, and the command line."""

from __future__ import annotations

from pyspark.sql import functions as F

from amlwatch.__main__ import main
from amlwatch.operators import detection, exposure, risk
from amlwatch.sources.tables import load_tables
from helpers import rows_of


def test_scores_within_bounds_and_tiers_consistent(spark, sf001):
    t = load_tables(spark, sf001)
    s = risk.customer_risk_score(t.customers, t.txns, t.alerts)
    bad = s.where(
        F.col("composite_risk_score").isNotNull()
        & ((F.col("composite_risk_score") < 10) | (F.col("composite_risk_score") > 100))
    )
    assert bad.count() == 0
    assert s.where(F.col("composite_risk_score").isNull() != F.col("risk_tier").isNull()).count() == 0
    assert s.count() == t.customers.select("customer_id").distinct().count()


def test_outputs_unchanged_by_repartitioning(spark, sf001):
    t = load_tables(spark, sf001)
    shuffled = t.txns.repartition(17)
    for op in (detection.detect_structuring, detection.cash_amount_bands, exposure.jurisdiction_exposure,
               detection.amount_anomalies):
        assert rows_of(op(t.txns)) == rows_of(op(shuffled))


def test_breakdown_counts_sum_to_non_null_rows(spark, sf001):
    t = load_tables(spark, sf001)
    b = {(r["dimension"]): 0 for r in exposure.alert_breakdowns(t.alerts).collect()}
    for r in exposure.alert_breakdowns(t.alerts).collect():
        b[r["dimension"]] += r["count"]
    for dim, total in b.items():
        assert total == t.alerts.where(F.col(dim).isNotNull()).count()


def test_command_line(spark, data_root, capsys):
    small = f"{data_root}/sf0.001"
    assert main(["show", "risk_tier_counts", "--tables", small]) == 0
    assert "risk_tier" in capsys.readouterr().out
    assert main(["gate", "--tables", small]) == 1


def test_stored_scores_serve_the_lookups(spark, sf001, workdir):
    from amlwatch.plans import risk as risk_jobs

    stored = risk_jobs.store_risk_scores(spark, sf001, workdir + "/scores")
    assert rows_of(stored) == rows_of(risk_jobs.risk_scores(spark, sf001))
    ids = ["C000000017", "C999999999"]
    assert rows_of(risk_jobs.lookup_risk_profiles(spark, sf001, ids, scores_path=workdir + "/scores")) == rows_of(
        risk_jobs.lookup_risk_profiles(spark, sf001, ids)
    )
    assert rows_of(risk_jobs.critical_customers(spark, sf001, scores_path=workdir + "/scores")) == rows_of(
        risk_jobs.critical_customers(spark, sf001)
    )


def test_command_line_monitor_modes(spark, data_root, workdir, capsys):
    small = f"{data_root}/sf0.001"
    baseline = workdir + "/baseline"
    assert main(["monitor", "--tables", small, "--cutoff", "2024-07-01T00:00:00+00:00", "--baseline", baseline,
                 "--set-baseline"]) == 0
    assert main(["monitor", "--tables", small, "--cutoff", "2024-07-01T00:00:00+00:00", "--baseline", baseline,
                 "--report", workdir + "/report"]) == 0
    out = capsys.readouterr().out
    assert "n_records" in out and "healthy" in out
    assert spark.read.parquet(workdir + "/report/report").count() == 1
