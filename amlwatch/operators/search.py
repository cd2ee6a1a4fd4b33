"""Filters, pages and lookups behind the transaction monitor and service.

Filters compose into one predicate, which Catalyst pushes into the Parquet
scan.  Pages are found by an index that counts the rows of each id range, so that
only the range holding the page is sorted, however deep the page lies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amlwatch import config
from amlwatch.functions.columns import as_flag, is_high_risk, strict_date

#: Rows that one id range of a page index holds, and that are sorted for a page.
ROWS_PER_RANGE = 1_000_000


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def transaction_predicate(
    flagged_only: bool | None = None,
    min_amount=None,
    type: str | None = None,
    date_from=None,
    date_to=None,
) -> Column:
    """AND of the set filters; unset filters are ignored and nulls fail a set filter.

    The predicates stay plain comparisons (a null fails a WHERE clause), so
    Catalyst pushes the column filters into the Parquet scan.
    """
    cond = F.lit(True)
    if flagged_only:
        cond = cond & (F.col("is_flagged") == F.lit(True))
    if min_amount is not None:
        cond = cond & (F.col("amount_cad") >= F.lit(min_amount))
    if type is not None:
        cond = cond & (F.col("transaction_type") == F.lit(type))
    d = strict_date("transaction_date")
    # ISO dates sort as text, and only a text range reaches the Parquet scan.
    if date_from is not None:
        day = _as_date(date_from)
        cond = cond & (F.col("transaction_date") >= day.isoformat()) & (d >= F.lit(day))
    if date_to is not None:
        day = _as_date(date_to)
        cond = cond & (F.col("transaction_date") <= day.isoformat()) & (d <= F.lit(day))
    return cond


def filter_transactions(txns: DataFrame, **filters) -> DataFrame:
    """Rows passing every set filter, with ``is_high_risk_jurisdiction`` added."""
    return txns.where(transaction_predicate(**filters)).withColumn(
        "is_high_risk_jurisdiction", as_flag(is_high_risk("counterparty_country"))
    )


def capped_size(size: int) -> int:
    return max(1, min(int(size), config.MAX_PAGE_SIZE))


def page_index(rows: DataFrame, key: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """(first, last, rows): the ranges of ``key`` that hold about ``rows_per_range`` rows each.

    Store it to serve many pages of the same rows.  ``key`` must not be null;
    rows with the same key are in the same range.
    """
    ranges = max(1, -(-rows.count() // rows_per_range))
    return (
        rows.select(key).repartitionByRange(ranges, key).groupBy(F.spark_partition_id())
        .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("rows")).select("first", "last", "rows")
    )


def page_of(rows: DataFrame, order: list[str], page: int, size: int, index: DataFrame | None = None) -> tuple[DataFrame, int]:
    """One page of ``rows`` in the given order, and how many rows there are in all.

    ``index`` is the ``page_index`` of these rows by the first column of ``order``.
    """
    key, start = order[0], page * size
    counted = (index if index is not None else page_index(rows, key)).withColumn("_end", F.sum("rows").over(Window.orderBy("first")))
    holding = (F.col("_end") > start) & (F.col("_end") - F.col("rows") < start + size)
    found = counted.agg(
        F.min(F.when(holding, F.col("first"))).alias("first"),
        F.max(F.when(holding, F.col("last"))).alias("last"),
        F.min(F.when(holding, F.col("_end") - F.col("rows"))).alias("before"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total"),
    ).first()
    if found["first"] is None:
        return rows.limit(0), found["total"]
    inside = rows.where(F.col(key).between(found["first"], found["last"]))
    return inside.orderBy(*order).offset(start - found["before"]).limit(size), found["total"]


def page_transactions(
    txns: DataFrame,
    page: int = 0,
    size: int = config.DEFAULT_TXN_PAGE_SIZE,
    flagged_only: bool = False,
    min_amount=None,
    type: str | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """One zero-based page ordered by id, with ``total`` and ``total_pages``."""
    size = capped_size(size)
    passing = txns.where(transaction_predicate(flagged_only=flagged_only, min_amount=min_amount, type=type))
    rows, total = page_of(passing, ["transaction_id", "loaded_at"], page, size, index)
    return rows.select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "transaction_type",
        "amount_cad",
        "counterparty_country",
        "is_flagged",
        "loaded_at",
        F.lit(page).cast("int").alias("page"),
        F.lit(size).cast("int").alias("size"),
        F.lit(total).cast("long").alias("total"),
        F.lit(-(-total // size)).cast("int").alias("total_pages"),
    )


def search_alerts(
    alerts: DataFrame,
    status: str | None = None,
    flag_reason: str | None = None,
    page: int = 0,
    size: int = config.DEFAULT_ALERT_PAGE_SIZE,
    index: DataFrame | None = None,
) -> DataFrame:
    """Alerts filtered by exact status and reason, one page ordered by alert id."""
    return page_of(alerts.where(alert_predicate(status, flag_reason)), ["alert_id"], page, capped_size(size), index)[0]


def alert_predicate(status: str | None = None, flag_reason: str | None = None) -> Column:
    """AND of the set filters."""
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    if flag_reason is not None:
        cond = cond & (F.col("flag_reason") == F.lit(flag_reason))
    return cond


def search_risk_scores(
    risk_scores: DataFrame,
    tier: str | None = None,
    segment: str | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Risk scores filtered by tier, segment and minimum score, highest first."""
    cond = F.lit(True)
    if tier is not None:
        cond = cond & (F.col("risk_tier") == F.lit(tier))
    if segment is not None:
        cond = cond & (F.col("segment") == F.lit(segment))
    if min_score is not None:
        cond = cond & (F.col("composite_risk_score") >= F.lit(float(min_score)))
    return (
        risk_scores.where(cond)
        .select(
            "customer_id", "segment", "risk_rating", "composite_risk_score", "risk_tier", "flagged_txns", "escalations"
        )
        .orderBy(F.col("composite_risk_score").desc(), "customer_id")
    )


def lookup(df: DataFrame, key: str, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals one of ``ids`` exactly.

    A short literal list becomes an ``IN`` filter pushed into the scan; a
    DataFrame of ids becomes a left-semi join, so each row of ``df`` appears
    once however often its id is listed.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull())
        return df.join(wanted, key, "left_semi")
    values = sorted({i for i in ids if i is not None})
    return df.where(F.col(key).isin(values))


def lookup_transactions(txns: DataFrame, ids) -> DataFrame:
    """Every delivered row of the listed transaction ids."""
    return lookup(txns, "transaction_id", ids)


def lookup_customers(customers: DataFrame, ids) -> DataFrame:
    """One record per listed customer id found (re-sent copies collapse)."""
    return lookup(customers, "customer_id", ids).dropDuplicates(["customer_id"])


def lookup_risk_profiles(risk_scores: DataFrame, ids) -> DataFrame:
    return lookup(risk_scores, "customer_id", ids).select(
        "customer_id",
        "segment",
        "risk_rating",
        "composite_risk_score",
        "risk_tier",
        "total_txns",
        "flagged_txns",
        "escalations",
    )
