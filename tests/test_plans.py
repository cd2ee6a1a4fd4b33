"""Physical plans: pushdown, pruning, no Python UDFs where built-ins suffice."""

from __future__ import annotations

from amlwatch.plans import detection, reports, risk, search


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_structuring_filter_reaches_scan(spark, sf001):
    plan = _plan(detection.detect_structuring(spark, sf001))
    assert "PushedFilters: [IsNotNull(amount_cad)" in plan or "PushedFilters: [In(transaction_type" in plan
    assert "ReadSchema: struct<customer_id:string,transaction_type:string,amount_cad:decimal(18,2)>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_risk_score_aggregates_before_joins(spark, sf001):
    plan = _plan(risk.customer_risk_score(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") >= 4


def test_lookup_is_pushed_down(spark, sf001):
    plan = _plan(search.lookup_transactions(spark, sf001, ["TXN00000000042"]))
    assert "PushedFilters: [In(transaction_id" in plan or "EqualTo(transaction_id" in plan


def test_reports_have_no_python(spark, sf001):
    for df in (reports.monthly_trend(spark, sf001), reports.alert_aging(spark, sf001), reports.pep_exposure(spark, sf001)):
        p = _plan(df)
        assert "Python" not in p
