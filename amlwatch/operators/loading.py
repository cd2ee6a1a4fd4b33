"""Loading the transaction feed: checks, standard form and current versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amlwatch import config
from amlwatch.functions.columns import is_cash, strict_date

#: The standard spellings of transaction types.
TRANSACTION_TYPES = (
    "Wire Transfer", "Cash Deposit", "Cash Withdrawal", "Interac e-Transfer", "ACH", "Cheque Deposit", "POS",
)


def failed_checks() -> Column:
    """Names of the checks a delivered transaction fails; empty for a good record."""
    failures = {
        "amount_not_positive": ~F.coalesce(F.col("amount_cad") > 0, F.lit(False)),
        "type_missing": F.col("transaction_type").isNull(),
        "date_invalid": strict_date("transaction_date").isNull(),
    }
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in failures.items()]))


def standard_type(name: str = "transaction_type") -> Column:
    """A known type in its standard spelling, whatever its case and surrounding blanks; other text as written."""
    spelling = F.create_map(*[F.lit(x) for t in TRANSACTION_TYPES for x in (t.lower(), t)])
    return F.coalesce(spelling[F.lower(F.trim(name))], F.col(name))


def standard_values(record: str = "") -> dict[str, Column]:
    """The columns that the standard form changes, of the row itself or of a ``record`` column with a dot."""
    return {
        "transaction_date": strict_date(f"{record}transaction_date"),
        "transaction_type": standard_type(f"{record}transaction_type"),
        "flag_reason": F.nullif(f"{record}flag_reason", F.lit("")),
    }


def current_transactions(accepted: DataFrame) -> DataFrame:
    """The current version of each transaction in standard form, and how many versions it superseded.

    The version loaded last counts; of ties the one with the greatest amount,
    then the greatest row, compared column by column with nulls lowest.
    """
    row = F.struct(*accepted.columns)
    latest = accepted.groupBy("transaction_id").agg(
        F.max(F.struct("loaded_at", "amount_cad", row.alias("row"))).alias("_latest"),
        (F.count(F.lit(1)) - 1).alias("superseded"),
    )
    return latest.select("_latest.row.*", "superseded").withColumns(standard_values())


def merge_transactions(earlier: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """The current record of each transaction after a delivery, as delivered.

    ``earlier`` is the result of the last merge.  Besides the record's columns
    there are ``superseded``, the number of records it replaced in all,
    ``added`` and ``before``, the record that this delivery replaced.  Records
    are chosen as in ``current_transactions``, so deliveries merged one by one
    give the same as all at once.
    """
    columns = accepted.columns
    rows = accepted.select(*columns, F.lit(0).cast("long").alias("superseded"), F.lit(False).alias("_old"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*columns, "superseded", F.lit(True).alias("_old")))
    row = F.struct(*columns)
    merged = rows.groupBy("transaction_id").agg(
        F.max(F.struct("loaded_at", "amount_cad", row.alias("row"))).alias("_latest"),
        F.max(F.when(F.col("_old"), row)).alias("_before"),
        (F.sum(F.col("superseded") + 1) - 1).alias("superseded"),
    )
    replaced = F.when(F.col("_before") != F.col("_latest.row"), F.col("_before"))
    return merged.select("_latest.row.*", "superseded", F.col("_before").isNull().alias("added"), replaced.alias("before"))


def merge_changes(merged: DataFrame) -> DataFrame:
    """What a merge changed: one row per transaction added, corrected or sent again with a later load time."""
    compared = [c for c in merged.select("before.*").columns if c not in ("transaction_id", "loaded_at")]
    now, then = standard_values(), standard_values("before.")
    differs = [~now.get(c, F.col(c)).eqNullSafe(then.get(c, F.col(f"before.{c}"))) for c in compared]
    changed = F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in zip(compared, differs, strict=True)]))
    rows = merged.where("added OR before IS NOT NULL").withColumn("changed_columns", F.when(~F.col("added"), changed))
    kind = F.when(F.col("added"), "added").when(F.size("changed_columns") > 0, "corrected").otherwise("resent")
    later = ~F.col("loaded_at").eqNullSafe(F.col("before.loaded_at"))
    return rows.where(F.col("added") | (F.size("changed_columns") > 0) | later).select(
        "transaction_id", "customer_id", kind.alias("change"), "changed_columns", F.col("before.amount_cad").alias("old_amount_cad"), "amount_cad", "loaded_at"
    )


def reportable_cash() -> Column:
    """Cash transactions that must be reported to the regulator, by standard type and amount."""
    return is_cash(standard_type()) & (F.col("amount_cad") >= config.REPORTING_THRESHOLD)


def large_cash_reports(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Every reportable cash transaction with its customer's details, null where the customer is unknown."""
    details = ["segment", "country_of_origin", "is_pep", "risk_rating"]
    known = customers.select("customer_id", *details, F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    return transactions.where(reportable_cash()).join(known, "customer_id", "left").select(
        "transaction_id", "customer_id", "transaction_date", "transaction_type", "amount_cad", *details,
        F.coalesce("_known", F.lit(False)).alias("customer_known"),
    )


def update_alert_queue(alerts: DataFrame, opened: DataFrame, dispositions: DataFrame) -> DataFrame:
    """The alerts raised so far and those of ``opened`` whose transaction has none, with the latest decisions.

    Of decisions taken at the same moment the greatest status, then the
    greatest analyst code, counts.  Decisions without a status are ignored.
    """
    columns = opened.columns
    missing = opened.join(alerts.select("transaction_id"), "transaction_id", "left_anti").select(columns)
    queue = alerts.select(columns).dropDuplicates(["alert_id"]).withColumn("is_new", F.lit(False)).unionByName(
        missing.withColumn("is_new", F.lit(True))
    )
    latest = (
        dispositions.where(F.col("status").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct("decided_at", "status", "assigned_to")).alias("_latest"))
    )
    decided = F.col("_latest").isNotNull()
    return queue.join(latest, "transaction_id", "left").withColumns(
        {c: F.when(decided, F.col(f"_latest.{c}")).otherwise(F.col(c)) for c in ("status", "assigned_to")}
    ).select(*columns, "is_new")
