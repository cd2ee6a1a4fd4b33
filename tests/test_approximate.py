"""The sketch-based variants stay within their stated rank errors."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from amlwatch.operators import detection
from amlwatch.sources.tables import read_txns

CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _amounts(df) -> pd.DataFrame:
    return df.select("transaction_id", "transaction_type", df.amount_cad.cast("double").alias("a")).toPandas()


def test_anomalies_approx_within_admissible_fences(spark, sf001):
    tx = read_txns(spark, sf001)
    pdf = _amounts(tx).dropna(subset=["a"])
    out = _amounts(detection.amount_anomalies_approx(tx))
    got = set(zip(out["transaction_id"], out["transaction_type"].fillna("\x00null"), out["a"]))
    must, must_not = set(), set()
    for typ, g in pdf.groupby(pdf["transaction_type"].fillna("\x00null")):
        v = np.sort(g["a"].to_numpy())
        n = len(v)

        def band(p):
            lo = max(0, math.ceil(p * n - 0.01 * n))
            hi = min(n - 1, math.floor(p * n + 0.01 * n))
            return v[lo], v[hi]

        lo1, hi1 = max(0, math.ceil(0.24 * n)), min(n - 1, math.floor(0.26 * n))
        lo3, hi3 = max(0, math.ceil(0.74 * n)), min(n - 1, math.floor(0.76 * n))
        if lo1 > hi1 or lo3 > hi3:
            continue  # no amount has an admissible rank: any answer is allowed
        q1lo, q1hi = band(0.25)
        q3lo, q3hi = band(0.75)
        low_all, high_all = 2.5 * q1lo - 1.5 * q3hi, 4 * q3hi - 3 * q1lo
        low_none, high_none = 2.5 * q1hi - 1.5 * q3lo, 4 * q3lo - 3 * q1hi
        for tid, a in zip(g["transaction_id"], g["a"]):
            if a < low_all or a > high_all:
                must.add((tid, typ, a))
            if low_none <= a <= high_none:
                must_not.add((tid, typ, a))
    assert must <= got
    assert not (got & (must_not - must))
