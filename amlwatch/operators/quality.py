"""Data-quality checks on transaction batches and the KYC/transaction report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amlwatch.functions.columns import half_up_ratio, strict_date, utc_date

QUALITY_CHECKS = (
    "no_null_amounts",
    "positive_amounts",
    "valid_dates",
    "no_duplicate_txn_ids",
    "valid_transaction_types",
)


def row_counts(counted: Column) -> list[Column]:
    """Counts of the ``counted`` rows and of their failures; they add up over the parts of a batch."""
    failures = {
        "null_amounts": F.col("amount_cad").isNull(),
        "non_positive": F.col("amount_cad") <= 0,
        "bad_dates": strict_date("transaction_date").isNull(),
        "null_types": F.col("transaction_type").isNull(),
    }
    return [F.count_if(counted).alias("rows"), *[F.count_if(counted & failed).alias(name) for name, failed in failures.items()]]


def quality_counts(batch: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The failure counts behind the five batch checks: one row, or one per ``by`` group.

    A single pass; the distinct-id count is the only shuffle (by id).
    """
    return batch.groupBy(*(by or [])).agg(*row_counts(F.lit(True)), F.count_distinct("transaction_id").alias("distinct_ids"))


def _checks_of(c: DataFrame, by: list[str] | None = None) -> DataFrame:
    dup = F.col("rows") - F.col("distinct_ids")
    checks = [
        ("no_null_amounts", F.col("null_amounts") == 0, F.col("null_amounts")),
        ("positive_amounts", (F.col("non_positive") == 0) & (F.col("null_amounts") == 0), F.col("non_positive")),
        ("valid_dates", F.col("bad_dates") == 0, F.col("bad_dates")),
        ("no_duplicate_txn_ids", dup == 0, dup),
        ("valid_transaction_types", F.col("null_types") == 0, F.col("null_types")),
    ]
    passed_n = sum(F.when(ok, 1).otherwise(0) for _, ok, _ in checks)
    return c.select(
        *(by or []),
        "rows",
        F.array(
            *[
                F.struct(F.lit(name).alias("check"), ok.alias("passed"), cnt.cast("long").alias("failed_count"))
                for name, ok, cnt in checks
            ]
        ).alias("_checks"),
        (passed_n == len(checks)).alias("overall_passed"),
        half_up_ratio(passed_n * 100, F.lit(len(checks)), 1).alias("quality_score"),
    )


def batch_quality_checks(batch: DataFrame) -> DataFrame:
    """The five batch checks, one row each, with overall verdict and score."""
    s = _checks_of(quality_counts(batch))
    return s.select(F.explode("_checks").alias("_c"), "overall_passed", "quality_score").select(
        "_c.check", "_c.passed", "_c.failed_count", "overall_passed", "quality_score"
    )


def quality_summary(batch: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``rows, overall_passed, quality_score`` of the batch checks (per ``by`` group if given)."""
    return quality_of_counts(quality_counts(batch, by), by)


def quality_of_counts(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The summary from counts made by ``quality_counts``, or added up from ``row_counts`` of parts."""
    return _checks_of(counts, by).select(*(by or []), "rows", "overall_passed", "quality_score")


DATA_QUALITY_ISSUES = (
    ("Missing transaction_type", "High"),
    ("Non-positive transaction amounts", "High"),
    ("Future-dated transactions", "Medium"),
    ("Customers with zero transactions", "Low"),
)


def data_quality_report(customers: DataFrame, txns: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Non-zero data-quality issues with severity, issue totals and a score.

    Customers without transactions come from an anti-join against the
    distinct transacting customer ids (pre-aggregated map-side, so a very
    active customer adds one row per partition, not all its rows).
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    t = txns.agg(
        F.count_if(F.col("transaction_type").isNull()).alias("_c0"),
        F.count_if(F.col("amount_cad") <= 0).alias("_c1"),
        F.count_if(strict_date("transaction_date") > F.lit(as_of)).alias("_c2"),
    )
    active = txns.select("customer_id").distinct()
    idle = customers.select("customer_id").distinct().join(active, "customer_id", "left_anti")
    idle_count = idle.agg(F.count(F.lit(1))).scalar()
    t = t.withColumn("_c3", idle_count)
    counts: list[Column] = [F.col("_c0"), F.col("_c1"), F.col("_c2"), F.col("_c3")]
    issues = F.array(
        *[
            F.struct(F.lit(name).alias("check"), cnt.cast("long").alias("count"), F.lit(sev).alias("severity"))
            for (name, sev), cnt in zip(DATA_QUALITY_ISSUES, counts)
        ]
    )
    present = F.filter(issues, lambda x: x["count"] > 0)
    rows = t.select(present.alias("_issues"))
    rows = rows.select(
        "_issues",
        F.size("_issues").cast("long").alias("total_issues"),
        F.size(F.filter("_issues", lambda x: x["severity"] == F.lit("High"))).cast("long").alias("high_severity"),
    )
    rows = rows.withColumn(
        "data_quality_score", half_up_ratio((F.lit(8) - F.col("total_issues")) * 100, F.lit(8), 1)
    )
    return rows.select(
        F.explode("_issues").alias("_i"), "total_issues", "high_severity", "data_quality_score"
    ).select("_i.check", "_i.count", "_i.severity", "total_issues", "high_severity", "data_quality_score")


def data_quality_summary(customers: DataFrame, txns: DataFrame, as_of) -> DataFrame:
    """One row ``data_quality_score, total_issues, high_severity``; 100, 0, 0 when clean."""
    r = data_quality_report(customers, txns, as_of)
    return r.agg(
        F.coalesce(F.max("data_quality_score"), F.lit(100.0)).alias("data_quality_score"),
        F.coalesce(F.max("total_issues"), F.lit(0)).cast("long").alias("total_issues"),
        F.coalesce(F.max("high_severity"), F.lit(0)).cast("long").alias("high_severity"),
    )


def ci_data_gate(txns: DataFrame) -> DataFrame:
    """Release gate figures: rows, smallest amount, null amounts, missing dates, verdict."""
    g = txns.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("amount_cad").alias("min_amount"),
        F.count_if(F.col("amount_cad").isNull()).alias("null_amounts"),
        F.count_if(strict_date("transaction_date").isNull()).alias("missing_dates"),
    )
    passed = (
        (F.col("row_count") > 0)
        & (F.col("null_amounts") == 0)
        & F.coalesce(F.col("min_amount") > 0, F.lit(False))
        & (F.col("missing_dates") == 0)
    )
    return g.withColumn("passed", passed)


CONTENT_COLUMNS = (
    "customer_id",
    "transaction_date",
    "transaction_type",
    "channel",
    "amount_cad",
    "counterparty_country",
    "is_flagged",
    "flag_reason",
)


def duplicate_deliveries(txns: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, and how the deliveries differ.

    ``kind`` is 'identical copies' when every delivery is the same record,
    're-sent' when only ``loaded_at`` differs, and 'corrected' when the
    content (amount, type, ...) changed.  The rows are shuffled once by
    transaction id (ids repeat rarely, so no key is hot); the three nested
    groupings below all reuse that partitioning and the counts are exact.
    """
    content = list(CONTENT_COLUMNS)
    by_id = txns.repartition("transaction_id")
    records = by_id.groupBy("transaction_id", *content, "loaded_at").agg(F.count(F.lit(1)).alias("_c"))
    versions = records.groupBy("transaction_id", *content).agg(
        F.sum("_c").alias("_c"),
        F.count(F.lit(1)).alias("_records"),
        F.min("loaded_at").alias("_first"),
        F.max("loaded_at").alias("_last"),
    )
    g = versions.groupBy("transaction_id").agg(
        F.sum("_c").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.sum("_records").alias("_records"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
        F.min("customer_id").alias("customer_id"),
    )
    kind = (
        F.when(F.col("_records") == 1, F.lit("identical copies"))
        .when(F.col("distinct_versions") == 1, F.lit("re-sent"))
        .otherwise(F.lit("corrected"))
    )
    return (
        g.where(F.col("deliveries") > 1)
        .select(
            "transaction_id", "customer_id", F.col("deliveries").cast("long").alias("deliveries"), "distinct_versions",
            "first_loaded_at", "last_loaded_at", kind.alias("kind"),
        )
        .orderBy(F.col("deliveries").desc(), "transaction_id")
    )


def late_arrivals(txns: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per load month: rows, rows loaded more than ``max_delay_days`` after their date, share and worst delay.

    Rows without a strict booking date are counted in ``rows`` but can be
    neither late nor on time; future-dated rows have a negative delay.
    """
    load_day = utc_date("loaded_at")
    delay = F.datediff(load_day, strict_date("transaction_date"))
    g = txns.groupBy(F.trunc(load_day, "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > max_delay_days).alias("late_rows"),
        F.max(F.when(delay > max_delay_days, delay)).alias("max_delay_days"),
    )
    return g.select(
        "load_month", "rows", "late_rows", half_up_ratio(F.col("late_rows") * 100, F.col("rows"), 1).alias("late_pct"),
        "max_delay_days",
    ).orderBy("load_month")
