"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amlwatch import config

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; anything else becomes null.

    Blanks, other layouts (``31/12/2024``, ``2024-1-2``) and impossible
    calendar dates (``2024-02-30``) are rejected, never guessed.
    """
    c = col_of(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def in_list(c: Column | str, values: Iterable) -> Column:
    """Exact membership; null for a null value, so in a filter it fails.

    Kept as a plain ``IN`` so Catalyst can push it into the Parquet scan.
    """
    return col_of(c).isin(list(values))


def as_flag(c: Column) -> Column:
    """A predicate as an output flag: null becomes false."""
    return F.coalesce(c, F.lit(False))


def is_cash(type_col: Column | str = "transaction_type", cash_types=config.CASH_TYPES) -> Column:
    return in_list(type_col, cash_types)


def is_high_risk(
    country_col: Column | str = "counterparty_country", countries=config.HIGH_RISK_COUNTRIES
) -> Column:
    return in_list(country_col, countries)


def is_true(c: Column | str) -> Column:
    """True only for a true boolean; null counts as false."""
    return F.coalesce(col_of(c), F.lit(False))


def _exact(c: Column, scale: int) -> Column:
    """An exact number with ``scale`` decimals as an integer decimal(38,0)."""
    return (c * F.lit(10**scale)).cast(T.DecimalType(38, 0)) if scale else c.cast(T.DecimalType(38, 0))


def half_up_ratio(num: Column, den: Column, digits: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly.

    ``num`` must be an exact number (an integer count or a decimal with
    ``num_scale`` decimals) and ``den`` a positive integer.  The quotient is
    formed with integer arithmetic, so no binary rounding or intermediate
    decimal rounding can move a value across a half.  Null when ``den`` is 0 or
    null or ``num`` is null.
    """
    p = _exact(num, num_scale) * F.lit(10**digits)
    p = p.cast(T.DecimalType(38, 0))
    q = (den.cast(T.DecimalType(38, 0)) * F.lit(10**num_scale)).cast(T.DecimalType(38, 0))
    a = (F.abs(p) * 2 + q).cast(T.DecimalType(38, 0))
    b = (q * 2).cast(T.DecimalType(38, 0))
    quotient = ((a - a % b) / b).cast(T.DecimalType(38, 0))
    signed = F.when(p < 0, -quotient).otherwise(quotient)
    value = (signed.cast(T.DoubleType()) / F.lit(float(10**digits))) if digits else signed.cast(T.DoubleType())
    return F.when(den > 0, value)


def half_up_amount_mean(total: Column, n: Column, digits: int = 2) -> Column:
    """Mean of amounts held as decimal(*,2), rounded half-up to ``digits``."""
    return half_up_ratio(total, n, digits, num_scale=2)


def pct(count: Column, total: Column, digits: int) -> Column:
    """``100 * count / total`` rounded half-up to ``digits`` decimals."""
    return half_up_ratio(count * F.lit(100), total, digits)


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts as decimal(38,2); null when all inputs are null."""
    return F.sum(col_of(c)).cast(T.DecimalType(38, 2))


def count_true(c: Column) -> Column:
    return F.count_if(is_true(c))
