"""Small hand-built tables for boundary tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from amlwatch import schemas

LOADED = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def txn(
    tid,
    cid="C1",
    date="2024-03-01",
    ttype="Cash Deposit",
    amount="100.00",
    country="Canada",
    flagged=False,
    reason=None,
    loaded=LOADED,
    channel="Branch",
):
    amt = None if amount is None else Decimal(amount)
    return (tid, cid, date, ttype, channel, amt, country, flagged, reason, loaded)


def txns(spark, rows):
    return spark.createDataFrame(rows, schemas.TXNS)


def customer(cid, segment="Retail", rating="Low", pep=False, country="Canada"):
    return (cid, segment, country, dt.date(2020, 1, 1), pep, rating, 5000)


def customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


def alert(aid, tid="T1", cid="C1", status="Under Review", amount="100.00", analyst="AN-1", reason="STRUCTURING"):
    amt = None if amount is None else Decimal(amount)
    return (aid, tid, cid, dt.date(2024, 3, 1), reason, amt, status, analyst)


def alerts(spark, rows):
    return spark.createDataFrame(rows, schemas.ALERTS)
