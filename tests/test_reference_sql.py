"""Every job compared with the DuckDB SQL that states its result."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from amlwatch.operators.reference import reference_sql
from amlwatch.plans import export, search
from amlwatch.sources import csv as csv_io
from amlwatch.sources import json as json_io
from amlwatch.sources.tables import read_alerts, read_txns

from helpers import duck_con, duck_rows, rows_of

CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2025, 1, 31)
CUT = {"cutoff": "2024-07-01 00:00:00+00"}


def _ids(values):
    return ", ".join(f"'{v}'" for v in values)


TXN_IDS = ["TXN00000000042", "TXN00000000900", "TXN99999999999", "txn00000000042"]
CUSTOMER_IDS = ["C000000017", "C000000002", "C000000002", "C999999999"]
PROFILE_IDS = ["C000000017", "C000000001", "C999999999", "c000000017"]
WIRE_FILTER = (
    "coalesce(is_flagged, false) AND coalesce(amount_cad >= 5000, false)"
    " AND coalesce(transaction_type = 'Wire Transfer', false)"
    " AND coalesce(_d >= DATE '2024-03-01', false) AND coalesce(_d <= DATE '2024-06-30', false)"
)


def _csv_round_trip(spark, d, work):
    path = os.path.join(work, "txns_csv")
    csv_io.write_csv(read_txns(spark, d), path)
    return csv_io.read_transactions_csv(spark, path)


def _json_round_trip(spark, d, work):
    path = os.path.join(work, "alerts_json")
    json_io.write_json_arrays(read_alerts(spark, d).repartition(3), path)
    return json_io.read_alerts_json(spark, path)


def test_export_counts_match_inputs(spark, sf001, workdir):
    out = {r.table_name: r.row_count for r in export.aml_export(spark, sf001, workdir).collect()}
    con = duck_con(sf001)
    assert out["customers"] == con.sql("select count(*) from customers").fetchall()[0][0]
    assert out["transactions"] == con.sql("select count(*) from txns").fetchall()[0][0]
    assert out["alerts"] == con.sql("select count(*) from alerts").fetchall()[0][0]
    want_struct, _ = duck_rows(con, reference_sql("detect_structuring"))
    assert out["structuring_suspects"] == sum(want_struct.values())
    again = {r.table_name: r.row_count for r in export.aml_export(spark, sf001, workdir).collect()}
    assert again == out


def test_report_suite_counts(spark, sf001, workdir):
    out = {r.report_name: r.row_count for r in export.sql_report_suite(spark, sf001, workdir).collect()}
    con = duck_con(sf001)
    for name, n in out.items():
        want, _ = duck_rows(con, reference_sql(name))
        assert n == sum(want.values()), name
        written = spark.read.parquet(os.path.join(workdir, name))
        assert rows_of(written) == want


def test_export_reads_back_identical(spark, sf001, workdir):
    from amlwatch import schemas
    from amlwatch.operators import detection as det_ops
    from amlwatch.operators import exposure as exp_ops
    from amlwatch.operators import risk as risk_ops
    from amlwatch.sources.tables import load_tables

    export.aml_export(spark, sf001, workdir).collect()
    t = load_tables(spark, sf001)
    sources = {
        "customers": t.customers,
        "transactions": t.txns,
        "alerts": t.alerts,
        "structuring_suspects": det_ops.detect_structuring(t.txns),
        "customer_risk_scores": risk_ops.customer_risk_score(t.customers, t.txns, t.alerts),
        "jurisdiction_exposure": exp_ops.jurisdiction_exposure(t.txns),
    }
    from pyspark.sql import functions as F

    def blank_as_null(df):
        # Spark's CSV reader returns a quoted empty string as null.
        return df.select([F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])

    for name, src in sources.items():
        back = spark.read.schema(src.schema).option("header", "true").csv(os.path.join(workdir, name))
        assert rows_of(back) == rows_of(blank_as_null(src)), name
    assert schemas.TXNS == t.txns.schema
