"""Declared schemas of the input tables and derived records.

Readers apply these schemas instead of inferring types from the data, so a
malformed file cannot silently change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country_of_origin", T.StringType()),
        T.StructField("account_opened", T.DateType()),
        T.StructField("is_pep", T.BooleanType()),
        T.StructField("risk_rating", T.StringType()),
        T.StructField("monthly_income_est", T.LongType()),
    ]
)

# The transaction feed as delivered: the booking date stays text because the
# feed carries unparseable dates that the quality checks must see.
TXNS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount_cad", T.DecimalType(18, 2)),
        T.StructField("counterparty_country", T.StringType()),
        T.StructField("is_flagged", T.BooleanType()),
        T.StructField("flag_reason", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Transactions as loaded from CSV exports: the date is typed on read.
TXNS_TYPED = T.StructType(
    [
        f if f.name != "transaction_date" else T.StructField("transaction_date", T.DateType())
        for f in TXNS.fields
    ]
)

ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("alert_date", T.DateType()),
        T.StructField("flag_reason", T.StringType()),
        T.StructField("amount_cad", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("assigned_to", T.StringType()),
    ]
)

BASELINE = T.StructType(
    [
        T.StructField("computed_at", T.TimestampType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("amount_mean", T.DoubleType()),
        T.StructField("amount_std", T.DoubleType()),
        T.StructField("amount_p50", T.DoubleType()),
        T.StructField("amount_p95", T.DoubleType()),
        T.StructField("amount_p99", T.DoubleType()),
        T.StructField("flag_rate", T.DoubleType()),
        T.StructField("structuring_rate", T.DoubleType()),
        T.StructField("hrc_rate", T.DoubleType()),
        T.StructField("inner_edges", T.ArrayType(T.DoubleType())),
        T.StructField("bin_shares", T.ArrayType(T.DoubleType())),
    ]
)

# Risk scores as exported to CSV (every column of the customer risk score).
RISK_SCORES = T.StructType(
    CUSTOMERS.fields
    + [
        T.StructField("score_base", T.DoubleType()),
        T.StructField("score_pep", T.DoubleType()),
        T.StructField("score_behaviour", T.DoubleType()),
        T.StructField("score_jurisdiction", T.DoubleType()),
        T.StructField("score_escalations", T.DoubleType()),
        T.StructField("total_txns", T.LongType()),
        T.StructField("flagged_txns", T.LongType()),
        T.StructField("total_amount", T.DecimalType(38, 2)),
        T.StructField("hrc_txn_count", T.LongType()),
        T.StructField("escalations", T.LongType()),
        T.StructField("composite_risk_score", T.DoubleType()),
        T.StructField("risk_tier", T.StringType()),
    ]
)

TABLE_SCHEMAS = {"customers": CUSTOMERS, "txns": TXNS, "alerts": ALERTS}
