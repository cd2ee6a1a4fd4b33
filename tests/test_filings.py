"""Split cash, suspicious transaction reports and rule outcomes, on small made-up rows and against plain SQL."""

from __future__ import annotations

import datetime as dt

from frames import customer, customers, txn, txns
from helpers import duck_con, duck_rows, rows_of
from pyspark.sql import functions as F

from amlwatch.operators import filings, loading
from amlwatch.plans import filings as jobs

LATER = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
CURRENT = """
    SELECT * REPLACE (
        CAST(transaction_date AS date) AS transaction_date,
        CASE lower(trim(transaction_type)) WHEN 'cash deposit' THEN 'Cash Deposit'
            WHEN 'cash withdrawal' THEN 'Cash Withdrawal' ELSE transaction_type END AS transaction_type)
    FROM txns
    WHERE amount_cad > 0 AND transaction_type IS NOT NULL
        AND regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2}') AND try_cast(transaction_date AS date) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC, amount_cad DESC) = 1
"""


def current(spark, rows):
    return loading.current_transactions(txns(spark, rows)).drop("superseded")


def decisions(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, status string, assigned_to string, decided_at timestamp")


def test_split_cash_reaches_the_threshold_exactly(spark):
    rows = [
        txn("B", amount="4000.00"), txn("A", amount="6000.00", ttype=" cash deposit"),
        txn("C", "C2", amount="9999.99"), txn("D", "C2", amount="0.01", date="2024-03-02"),  # another day
        txn("E", "C3", amount="9000.00"), txn("F", "C3", amount="9000.00", ttype="Cash Withdrawal"),  # not added together
        txn("G", "C4", amount="10000.00"), txn("H", "C4", amount="9999.99"),  # reported on its own
        txn("I", "C5", amount="6000.00"), txn("I", "C5", amount="6000.00", loaded=LATER),  # sent again
        txn("J", None, amount="5000.00"), txn("K", None, amount="5000.01"),
    ]
    got = {r.customer_id: (r.txn_count, str(r.total_amount), str(r.largest_amount), r.transaction_ids) for r in filings.split_cash_reports(current(spark, rows)).collect()}
    assert got == {"C1": (2, "10000.00", "6000.00", ["A", "B"]), None: (2, "10000.01", "5000.01", ["J", "K"])}


def test_split_cash_of_whole_tables(spark, sf001, workdir):
    want, columns = duck_rows(duck_con(sf001), f"""
        SELECT customer_id, transaction_date, transaction_type, count(*) AS txn_count, sum(amount_cad) AS total_amount,
            max(amount_cad) AS largest_amount, list(transaction_id ORDER BY transaction_id) AS transaction_ids
        FROM ({CURRENT}) WHERE transaction_type IN ('Cash Deposit', 'Cash Withdrawal') AND amount_cad < 10000
        GROUP BY ALL HAVING sum(amount_cad) >= 10000""")
    got = jobs.split_cash_reports(spark, sf001, workdir)
    assert got.columns == columns and rows_of(got) == want and want


def test_reports_list_unknown_customers_and_transactions(spark):
    loaded = current(spark, [txn("A", amount="10.00"), txn("B", amount="5.00", date="2024-04-01"), txn("C")])
    queue = spark.createDataFrame(
        [("C1", "B", "ESCALATED TO FINTRAC ", "STRUCTURING"), ("C1", "A", "Escalated to FINTRAC", "MANUAL_REFERRAL"),
         ("C1", "A", "Escalated to FINTRAC", "STRUCTURING"), ("C1", "C", "Closed - No Action", "STRUCTURING"),
         ("C9", "X", "Escalated to FINTRAC", None), ("C2", "C", None, "STRUCTURING")],
        "customer_id string, transaction_id string, status string, flag_reason string",
    )
    people = customers(spark, [customer("C1"), customer("C1"), customer("C2")])
    scores = people.select("customer_id", F.lit(12.5).alias("composite_risk_score"))
    got = {r.customer_id: r for r in filings.suspicious_transaction_reports(queue, loaded, people, scores).collect()}
    assert set(got) == {"C1", "C9"}
    known, unknown = got["C1"], got["C9"]
    assert (known.customer_known, known.segment, known.composite_risk_score, known.txn_count, known.unconfirmed_txns) == (True, "Retail", 12.5, 2, 0)
    assert (float(known.total_amount), known.first_txn, known.last_txn) == (15.0, dt.date(2024, 3, 1), dt.date(2024, 4, 1))
    assert (known.flag_reasons, known.transaction_ids) == (["MANUAL_REFERRAL", "STRUCTURING"], ["A", "B"])
    assert (unknown.customer_known, unknown.segment, unknown.txn_count, unknown.unconfirmed_txns) == (False, None, 1, 1)
    assert (unknown.total_amount, unknown.first_txn, unknown.flag_reasons, unknown.transaction_ids) == (None, None, [], ["X"])


def test_reports_of_whole_tables(spark, sf001, workdir):
    got = jobs.suspicious_transaction_reports(spark, sf001, workdir)
    queue = spark.read.parquet(f"{workdir}/alert_queue/part-0").where("lower(trim(status)) = 'escalated to fintrac'")
    listed = got.select("customer_id", F.explode("transaction_ids"))
    assert rows_of(listed) == rows_of(queue.select("customer_id", "transaction_id").distinct())
    assert got.count() == got.select("customer_id").distinct().count() > 0
    loaded = spark.read.parquet(f"{workdir}/transactions").select("transaction_id", "amount_cad")
    total = queue.select("customer_id", "transaction_id").distinct().join(loaded, "transaction_id").agg(F.sum("amount_cad")).first()[0]
    assert got.agg(F.sum("total_amount")).first()[0] == total


def test_outcomes_take_the_latest_decision(spark):
    rows = [
        txn("A", amount="5000.00"), txn("B", amount="5000.00"), txn("C", amount="9600.00"), txn("D", amount="1.00", flagged=True),
        txn("E", amount="1.00"),
    ]
    early = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    taken = [
        ("A", "Closed - No Action", None, early), ("A", " escalated to fintrac", None, LATER), ("A", None, None, LATER + dt.timedelta(1)),
        ("B", "Closed - No Action", None, early), ("B", "Escalated to FINTRAC", None, early),  # the greater of a tie
        ("C", "Under Review", None, early), ("D", "Escalated to FINTRAC", None, early), ("X", "Escalated to FINTRAC", None, early),
    ]
    got = filings.rule_outcomes(current(spark, rows), decisions(spark, taken + taken))
    assert {tuple(r) for r in got.collect()} == {
        ("ROUND_AMOUNT_CASH", 2, 2, 0, 0, 1.0, 2 / 3), ("STRUCTURING", 1, 0, 0, 1, None, 0.0),
        ("HIGH_RISK_JURISDICTION", 0, 0, 0, 0, None, 0.0), ("NONE", 2, 1, 0, 1, 1.0, 1 / 3),
    }
    empty = filings.rule_outcomes(current(spark, []), decisions(spark, [])).collect()
    assert len(empty) == 4 and all(r.transactions == 0 and r.share_of_escalations is None for r in empty)


def test_outcomes_of_whole_tables(spark, sf001, workdir):
    con = duck_con(sf001)
    con.sql(f"CREATE VIEW dispositions AS SELECT * FROM read_parquet('{sf001}/dispositions.parquet')")
    want, columns = duck_rows(con, f"""
        WITH latest AS (
            SELECT transaction_id, lower(trim(status)) AS status FROM dispositions WHERE status IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY decided_at DESC, dispositions.status DESC) = 1
        ), judged AS (
            SELECT latest.status, CASE
                WHEN transaction_type LIKE 'Cash %' AND amount_cad IN (5000, 10000, 15000, 20000, 25000, 50000) THEN 'ROUND_AMOUNT_CASH'
                WHEN transaction_type LIKE 'Cash %' AND amount_cad BETWEEN 9500 AND 9999.99 THEN 'STRUCTURING'
                WHEN counterparty_country IN ('Cayman Islands', 'Panama', 'Nigeria') AND amount_cad > 5000 THEN 'HIGH_RISK_JURISDICTION'
                ELSE 'NONE' END AS rule
            FROM ({CURRENT}) LEFT JOIN latest USING (transaction_id)
        ), counted AS (
            SELECT rule, count(*) AS transactions, count_if(status = 'escalated to fintrac') AS escalated,
                count_if(status = 'closed - no action') AS closed FROM judged GROUP BY rule
        )
        SELECT rule, transactions, escalated, closed, transactions - escalated - closed AS undecided,
            escalated / (escalated + closed) AS escalated_share, escalated / sum(escalated) OVER () AS share_of_escalations
        FROM counted""")
    got = jobs.rule_outcomes(spark, sf001, workdir)
    assert got.columns == columns and rows_of(got) == want and len(want) == 4
