"""Thresholds and edge rules on hand-written rows."""

from __future__ import annotations

import datetime as dt

from amlwatch.operators import detection, exposure, quality, reports, risk, search, velocity
from frames import alert, alerts, customer, customers, txn, txns


def test_structuring_band_edges(spark):
    df = txns(spark, [txn("T1", amount="9499.99"), txn("T2", amount="9500.00"), txn("T3", amount="9999.99"),
                      txn("T4", amount="10000.00"), txn("T5", amount=None)])
    out = detection.detect_structuring(df).collect()
    assert [(r.customer_id, r.txn_count, str(r.total_amount)) for r in out] == [("C1", 2, "19499.99")]
    assert out[0].avg_amount == 9750.0


def test_structuring_needs_two_and_cash(spark):
    df = txns(spark, [txn("T1", amount="9600.00"), txn("T2", amount="9600.00", ttype="Wire Transfer"),
                      txn("T3", amount="9600.00", ttype="cash deposit")])
    assert detection.detect_structuring(df).count() == 0


def test_flag_rules_first_match(spark):
    df = txns(spark, [
        txn("T1", ttype="Wire Transfer", amount="5000.00", country="Panama"),
        txn("T2", ttype="Wire Transfer", amount="5000.01", country="Panama"),
        txn("T3", ttype="Cash Deposit", amount="10000.00", country="Panama"),
        txn("T4", ttype="Cash Withdrawal", amount="9700.00", country="Nigeria"),
        txn("T5", ttype=None, amount="10000.00", country=None),
        txn("T6", ttype="Wire Transfer", amount=None, country="Panama"),
        txn("T7", ttype="Wire Transfer", amount="6000.00", country="panama"),
    ])
    got = {r.transaction_id: r.flag_reason for r in detection.flag_transactions(df).collect()}
    assert got == {"T1": None, "T2": "HIGH_RISK_JURISDICTION", "T3": "ROUND_AMOUNT_CASH", "T4": "STRUCTURING",
                   "T5": None, "T6": None, "T7": None}


def test_derive_alerts_latest_record_wins(spark):
    late = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    df = txns(spark, [
        txn("T1", amount="100.00", flagged=True, reason="STRUCTURING"),
        txn("T1", amount="200.00", flagged=True, reason="STRUCTURING", loaded=late),
        txn("T1", amount=None, flagged=True, reason="STRUCTURING", loaded=late),
        txn("T2", amount="50.00", flagged=False),
        txn("T3", amount="70.00", flagged=True, reason="MANUAL_REFERRAL", date="31/12/2024"),
    ])
    out = {r.transaction_id: r for r in detection.derive_alerts(df).collect()}
    assert set(out) == {"T1", "T3"}
    assert str(out["T1"].amount_cad) == "200.00" and out["T1"].status == "Under Review"
    assert out["T3"].alert_date is None and out["T1"].alert_date == dt.date(2024, 3, 1)
    assert len({r.alert_id for r in out.values()}) == 2


def test_rolling_velocity_example(spark):
    base = dt.date(2024, 1, 1)
    days = [0, 0, 6, 6, 7]
    rows = [txn(f"T{i}", date=(base + dt.timedelta(days=d)).isoformat()) for i, d in enumerate(days)]
    rows.append(txn("T9", date=" 2024-01-02"))
    out = velocity.rolling_velocity(txns(spark, rows)).orderBy("transaction_id").collect()
    assert [r.rolling_count for r in out] == [1, 2, 3, 4, 3]


def test_velocity_analysis_counts_rows(spark):
    rows = [txn(f"T{i}", date="2024-01-05") for i in range(6)]
    out = velocity.velocity_analysis(txns(spark, rows)).collect()
    assert [(r.customer_id, r.max_daily_burst, r.high_velocity_days) for r in out] == [("C1", 6, 2)]


def test_anomaly_on_fence_is_not_outlier(spark):
    # amounts 1..4 and 10: q1 = 2, q3 = 4, IQR 2, upper fence 10 -> 10 is on the fence
    rows = [txn(f"T{i}", amount=f"{a}.00", ttype="POS") for i, a in enumerate([1, 2, 3, 4, 10])]
    assert detection.amount_anomalies(txns(spark, rows)).count() == 0
    rows.append(txn("T9", amount="10.01", ttype="POS"))
    # with six values the quartiles move; 10.01 is above q3 + 3 IQR only if the fence is below it
    got = detection.amount_anomalies(txns(spark, rows)).collect()
    assert all(r.is_anomaly for r in got)


def test_anomaly_null_type_is_a_group(spark):
    rows = [txn(f"A{i}", amount="10.00", ttype=None) for i in range(8)] + [txn("A9", amount="1000.00", ttype=None)]
    got = detection.amount_anomalies(txns(spark, rows)).collect()
    assert [r.transaction_id for r in got] == ["A9"]


def test_cash_bands_edges(spark):
    rows = [txn("T1", amount="10000.00"), txn("T2", amount="25000.00"), txn("T3", amount=None),
            txn("T4", amount="9500.00"), txn("T5", amount="9499.99")]
    got = {r["amount_band"]: (r["count"], r["structuring_zone"]) for r in detection.cash_amount_bands(txns(spark, rows)).collect()}
    assert got["= $10K (Threshold)"] == (1, False)
    assert got["> $25K"] == (2, False)
    assert got["$9.5K–$9.999K ⚠"] == (1, True)
    assert got["$9K–$9.5K"] == (1, False)
    assert detection.structuring_zone_count(txns(spark, rows)).collect()[0].zone_txns == 1


def _score_inputs(spark, rating, pep, n_txn, n_flag, n_hrc, n_esc, cid="C1"):
    cu = customers(spark, [customer(cid, rating=rating, pep=pep)])
    rows = []
    for i in range(n_txn):
        rows.append(txn(f"T{i}", cid=cid, flagged=i < n_flag, country="Panama" if i < n_hrc else "Canada"))
    tx = txns(spark, rows) if rows else txns(spark, [txn("X", cid="OTHER")])
    al = alerts(spark, [alert(f"A{i}", cid=cid, status="Escalated to FINTRAC") for i in range(n_esc)] or [alert("A", cid="OTHER")])
    return cu, tx, al


def test_risk_tier_edges_differ_between_forms(spark):
    # base 10 + jurisdiction 15 = 25; Medium 40 + escalation 10 = 50; High 70 + 5 rows... use exact sums
    cases = [("Low", False, 5, 0, 5, 0, 25.0, "Low", "Medium"),
             ("Medium", False, 1, 0, 0, 1, 50.0, "Medium", "High"),
             ("High", False, 1, 0, 0, 0, 70.0, "High", "High"),
             ("Medium", True, 5, 0, 5, 0, 75.0, "High", "Critical")]
    for rating, pep, n, f, h, e, score, tier_report, tier_serving in cases:
        cu, tx, al = _score_inputs(spark, rating, pep, n, f, h, e)
        r = risk.customer_risk_score(cu, tx, al).collect()[0]
        b = risk.risk_score_breakdown(cu, tx, al).collect()[0]
        assert (r.composite_risk_score, r.risk_tier) == (score, tier_report)
        assert (b.composite_risk_score, b.risk_tier) == (score, tier_serving)


def test_risk_unknown_rating_and_no_activity(spark):
    cu = customers(spark, [customer("C1", rating="Low"), customer("C2", rating="Unrated"), customer("C2", rating="Unrated")])
    tx = txns(spark, [txn("T1", cid="C3")])
    al = alerts(spark, [alert("A1", cid="C3")])
    got = {r.customer_id: r for r in risk.customer_risk_score(cu, tx, al).collect()}
    assert set(got) == {"C1", "C2"}
    assert got["C1"].composite_risk_score == 10.0 and got["C1"].risk_tier == "Low" and got["C1"].total_txns == 0
    assert got["C2"].composite_risk_score is None and got["C2"].risk_tier is None
    served = {r.customer_id: r.composite_risk_score for r in risk.risk_score_breakdown(cu, tx, al).collect()}
    assert served["C2"] == 10.0


def test_behaviour_rounds_half_up_exactly(spark):
    # 30 * 1 / 8 = 3.75 -> score 13.75 -> 13.8 (binary floating point would give 13.7 or 13.8 by luck)
    cu, tx, al = _score_inputs(spark, "Low", False, 8, 1, 0, 0)
    r = risk.customer_risk_score(cu, tx, al).collect()[0]
    assert r.composite_risk_score == 13.8
    b = risk.risk_score_breakdown(cu, tx, al).collect()[0]
    assert b.score_breakdown.behaviour == 3.8


def test_monthly_trend_skips_missing_months(spark):
    rows = [txn("T1", date="2024-01-10", flagged=True), txn("T2", date="2024-01-11"),
            txn("T3", date="2024-03-10"), txn("T4", date="2024-04-01", flagged=True), txn("T5", date="N/A")]
    out = reports.monthly_trend(txns(spark, rows)).collect()
    assert [r.month for r in out] == ["2024-01", "2024-03", "2024-04"]
    assert [r.flag_rate_pct for r in out] == [50.0, 0.0, 100.0]
    assert [r.rolling_3m_flag_rate for r in out] == [50.0, 25.0, 50.0]
    assert [r.cumulative_count for r in out] == [2, 3, 4]


def test_alert_kpis_empty_and_threshold(spark):
    empty = alerts(spark, [alert("A", amount="1.00")]).where("false")
    r = exposure.alert_kpis(empty).collect()[0]
    assert (r.total_alerts, r.escalation_rate_pct, r.avg_alert_amount_cad, r.high_value_alerts) == (0, 0.0, None, 0)
    al = alerts(spark, [alert("A1", amount="10000.00"), alert("A2", amount="10000.01", status="Escalated to FINTRAC"),
                        alert("A3", amount=None, status=None)])
    r = exposure.alert_kpis(al).collect()[0]
    assert (r.total_alerts, r.escalation_rate_pct, r.high_value_alerts) == (3, 33.3, 1)
    assert r.avg_alert_amount_cad == 10000.01  # (10000.00 + 10000.01) / 2 = 10000.005 -> half-up


def test_alert_aging_null_groups(spark):
    al = alerts(spark, [alert("A1", analyst=None), alert("A2", analyst=None, status=None), alert("A3")])
    got = {(r.assigned_to, r.status): r.pct_of_analyst_queue for r in reports.alert_aging(al).collect()}
    assert got == {(None, "Under Review"): 50.0, (None, None): 50.0, ("AN-1", "Under Review"): 100.0}


def test_quality_null_amount(spark):
    df = txns(spark, [txn("T1", amount=None), txn("T2", amount="5.00"), txn("T2", amount="5.00", date="2024-02-30")])
    got = {r.check: (r.passed, r.failed_count) for r in quality.batch_quality_checks(df).collect()}
    assert got["no_null_amounts"] == (False, 1)
    assert got["positive_amounts"] == (False, 0)
    assert got["valid_dates"] == (False, 1)
    assert got["no_duplicate_txn_ids"] == (False, 1)
    scores = {r.quality_score for r in quality.batch_quality_checks(df).collect()}
    assert scores == {20.0}


def test_data_quality_report_only_nonzero(spark):
    cu = customers(spark, [customer("C1"), customer("C2"), customer("C2")])
    tx = txns(spark, [txn("T1", cid="C1", amount="0.00"), txn("T2", cid="C1", date="2026-01-01")])
    got = {r["check"]: (r["count"], r["severity"]) for r in quality.data_quality_report(cu, tx, "2025-01-31").collect()}
    assert got == {"Non-positive transaction amounts": (1, "High"), "Future-dated transactions": (1, "Medium"),
                   "Customers with zero transactions": (1, "Low")}
    r = quality.data_quality_report(cu, tx, "2025-01-31").collect()[0]
    assert (r.total_issues, r.high_severity, r.data_quality_score) == (3, 1, 62.5)


def test_page_size_cap(spark):
    df = txns(spark, [txn(f"T{i:03d}") for i in range(250)])
    page = search.page_transactions(df, page=2, size=500).collect()
    assert len(page) == 50 and page[0].size == 100 and page[0].total == 250 and page[0].total_pages == 3
    assert page[0].transaction_id == "T200"
    pages = [r.transaction_id for p in range(3) for r in search.page_transactions(df, page=p, size=100).collect()]
    assert pages == [f"T{i:03d}" for i in range(250)]


def test_an_index_finds_every_page(spark):
    # Made-up rows with a repeated id that crosses pages.
    df = txns(spark, [txn(f"T{i // 3 if i < 90 else 40:03d}", amount=f"{i + 1}.00") for i in range(250)])
    index = search.page_index(df, "transaction_id", rows_per_range=20)
    assert 3 < index.count() < 20
    found = [search.page_of(df, ["transaction_id", "amount_cad"], page, 7, index) for page in range(37)]
    assert [int(r.amount_cad) for rows, _ in found for r in rows.collect()] == list(range(1, 251))
    assert {total for _, total in found} == {250}
    assert search.page_of(df.limit(0), ["transaction_id"], 0, 7)[1] == 0


def test_lookup_exact_match(spark):
    cu = customers(spark, [customer("C1"), customer("C1"), customer("C2")])
    got = search.lookup_customers(cu, ["C1", "c1", "C1 ", "C9"]).collect()
    assert [r.customer_id for r in got] == ["C1"]


def test_duplicate_delivery_kinds(spark):
    late = dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)
    df = txns(spark, [
        txn("T1"), txn("T1"),
        txn("T2"), txn("T2", loaded=late),
        txn("T3", amount="10.00"), txn("T3", amount="12.00", loaded=late),
        txn("T4"),
    ])
    got = {r.transaction_id: (r.deliveries, r.distinct_versions, r.kind) for r in quality.duplicate_deliveries(df).collect()}
    assert got == {"T1": (2, 1, "identical copies"), "T2": (2, 1, "re-sent"), "T3": (2, 2, "corrected")}


def test_late_arrivals_threshold(spark):
    at = dt.datetime(2024, 3, 20, 10, tzinfo=dt.timezone.utc)
    df = txns(spark, [txn("T1", date="2024-03-13", loaded=at), txn("T2", date="2024-03-12", loaded=at),
                      txn("T3", date="N/A", loaded=at), txn("T4", date="2024-04-01", loaded=at)])
    r = quality.late_arrivals(df).collect()[0]
    assert (r.load_month, r.rows, r.late_rows, r.late_pct, r.max_delay_days) == (dt.date(2024, 3, 1), 4, 1, 25.0, 8)


def test_alert_backlog_age(spark):
    al = alerts(spark, [alert("A1"), alert("A2", status=None), alert("A3", status="Closed - No Action"),
                        alert("A4", analyst=None)])
    got = {r.assigned_to: r for r in exposure.alert_backlog_age(al, "2024-04-10").collect()}
    assert got["AN-1"].open_alerts == 2 and got["AN-1"].max_age_days == 40 and got["AN-1"].over_age_limit == 2
    assert got[None].open_alerts == 1 and got[None].avg_age_days == 40.0


def test_load_day_is_utc_whatever_the_session_zone(spark):
    from amlwatch.functions.columns import utc_date

    late_evening = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = txns(spark, [txn("T1", loaded=late_evening)])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("loaded_at").alias("d")).collect()[0].d == dt.date(2024, 3, 1)
        assert quality.late_arrivals(df).collect()[0].load_month == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_derive_alerts_with_dispositions(spark):
    df = txns(spark, [txn("T1", flagged=True, reason="STRUCTURING"), txn("T2", flagged=True, reason="STRUCTURING")])
    d = spark.createDataFrame(
        [("T1", "Under Review", "AN-1", 1), ("T1", "Escalated to FINTRAC", "AN-2", 2)],
        "transaction_id string, status string, assigned_to string, decided_at int",
    )
    out = {r.transaction_id: (r.status, r.assigned_to) for r in detection.derive_alerts(df, d).collect()}
    assert out == {"T1": ("Escalated to FINTRAC", "AN-2"), "T2": ("Under Review", None)}
