"""What the bank files with the regulator beyond single large cash transactions, and how well the rules find it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amlwatch import config
from amlwatch.functions.columns import is_cash, money_sum
from amlwatch.operators.detection import flag_reason_rule

#: The detection rules in the order they are tried, and the name for transactions that none of them flags.
RULES = (config.REASON_ROUND_AMOUNT, config.REASON_STRUCTURING, config.REASON_HIGH_RISK)
NO_RULE = "NONE"


def has_status(wanted: str, status: str = "status") -> Column:
    """Whether a status is the wanted one, whatever its case and surrounding blanks; false for null."""
    return F.coalesce(F.lower(F.trim(status)) == wanted.lower(), F.lit(False))


def split_cash_reports(transactions: DataFrame, threshold: int = config.REPORTING_THRESHOLD) -> DataFrame:
    """Cash below the reporting threshold that adds up to it within a customer's day.

    Takes current transactions in standard form.  Deposits and withdrawals are
    added up apart.  Transactions that must be reported on their own don't count.
    """
    keys = ["customer_id", "transaction_date", "transaction_type"]
    small = transactions.where(is_cash() & (F.col("amount_cad") < threshold))
    return (
        small.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            money_sum("amount_cad").alias("total_amount"),
            F.max("amount_cad").alias("largest_amount"),
            F.array_sort(F.collect_list("transaction_id")).alias("transaction_ids"),
        )
        .where(F.col("total_amount") >= threshold)
    )


def suspicious_transaction_reports(queue: DataFrame, transactions: DataFrame, customers: DataFrame, scores: DataFrame) -> DataFrame:
    """One report per customer with escalated alerts, with the transactions concerned.

    ``queue`` is the up-to-date alert queue, ``transactions`` the current ones in
    standard form and ``scores`` has composite_risk_score by customer_id.  A
    transaction that was never loaded is listed, but adds no amount or date.
    Details of an unknown customer are null.
    """
    cases = (
        queue.where(has_status(config.STATUS_ESCALATED))
        .groupBy("customer_id", "transaction_id")
        .agg(F.collect_set("flag_reason").alias("_reasons"))
    )
    loaded = transactions.select("transaction_id", "transaction_date", "amount_cad", F.lit(True).alias("_loaded"))
    reports = cases.join(loaded, "transaction_id", "left").groupBy("customer_id").agg(
        F.count("transaction_id").alias("txn_count"),
        F.count_if(F.col("transaction_id").isNotNull() & F.col("_loaded").isNull()).alias("unconfirmed_txns"),
        money_sum("amount_cad").alias("total_amount"),
        F.min("transaction_date").alias("first_txn"),
        F.max("transaction_date").alias("last_txn"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_reasons")))).alias("flag_reasons"),
        F.array_sort(F.collect_list("transaction_id")).alias("transaction_ids"),
    )
    details = ["segment", "country_of_origin", "is_pep", "risk_rating"]
    known = customers.select("customer_id", *details, F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    scored = scores.select("customer_id", "composite_risk_score").dropDuplicates(["customer_id"])
    return reports.join(known, "customer_id", "left").join(scored, "customer_id", "left").select(
        "customer_id", F.coalesce("_known", F.lit(False)).alias("customer_known"), *details, "composite_risk_score",
        "txn_count", "unconfirmed_txns", "total_amount", "first_txn", "last_txn", "flag_reasons", "transaction_ids",
    )


def rule_outcomes(transactions: DataFrame, dispositions: DataFrame) -> DataFrame:
    """How analysts decided on what each rule flags, and on what no rule flags; always one row for each.

    Takes current transactions in standard form; flags they came with are
    ignored.  A transaction's latest decision with a status counts, of ties the
    greatest status.
    """
    latest = (
        dispositions.where(F.col("status").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct("decided_at", "status"))["status"].alias("status"))
    )
    counts = (
        transactions.select("transaction_id", F.coalesce(flag_reason_rule(), F.lit(NO_RULE)).alias("rule"))
        .join(latest, "transaction_id", "left")
        .groupBy("rule")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(has_status(config.STATUS_ESCALATED)).alias("escalated"),
            F.count_if(has_status(config.STATUS_CLOSED)).alias("closed"),
        )
    )
    rules = transactions.sparkSession.createDataFrame([(rule,) for rule in (*RULES, NO_RULE)], "rule string")
    found = rules.join(counts, "rule", "left").fillna(0)
    all_escalated = F.sum("escalated").over(Window.partitionBy(F.lit(0)))  # over one row per rule
    return found.select(
        "rule", "transactions", "escalated", "closed",
        (F.col("transactions") - F.col("escalated") - F.col("closed")).alias("undecided"),
        F.try_divide("escalated", F.col("escalated") + F.col("closed")).alias("escalated_share"),
        F.try_divide("escalated", all_escalated).alias("share_of_escalations"),
    )
