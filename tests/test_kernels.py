"""Distributed kernels against brute-force versions on generated rows.

Rows are generated by the test with a hot customer owning a third of them,
repeated rows and ids, and small Arrow batches and many partitions, so the
cross-batch and cross-partition corrections are exercised.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from amlwatch.functions.quantiles import approx_quantiles, exact_quantiles
from amlwatch.operators.velocity import rolling_velocity, velocity_analysis
from frames import txn, txns


def _velocity_rows(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(n):
        cid = "C000000017" if rnd.random() < 0.34 else f"C{rnd.randint(1, 40):09d}"
        day = base + dt.timedelta(days=rnd.randint(0, 60))
        tid = f"TXN{rnd.randint(0, n // 2):011d}"
        rows.append(txn(tid, cid=cid, date=day.isoformat()))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    rows.append(txn("TXN99999999990", cid="C000000001", date="2024-02-30"))
    rows.append(txn("TXN99999999991", cid="C000000001", date=None))
    return rows


def _brute_velocity(rows, window=7):
    by_cust = defaultdict(list)
    for r in rows:
        d = r[2]
        try:
            day = dt.date.fromisoformat(d) if d and len(d) == 10 else None
        except ValueError:
            day = None
        if day is not None:
            by_cust[r[1]].append((day, r[0]))
    out = Counter()
    for cid, items in by_cust.items():
        items.sort()
        for i, (day, tid) in enumerate(items):
            prior = sum(1 for d2, _ in items if day - dt.timedelta(days=window - 1) <= d2 < day)
            first_same = next(j for j, (d2, _) in enumerate(items) if d2 == day)
            out[(tid, cid, day.isoformat(), prior + i - first_same + 1)] += 1
    return out


@pytest.mark.parametrize("seed,parts,batch", [(1, 16, 7), (2, 5, 1000), (3, 31, 3)])
def test_rolling_velocity_matches_brute_force(spark, seed, parts, batch):
    rows = _velocity_rows(seed, 1500)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = rolling_velocity(txns(spark, rows), num_partitions=parts).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got_c = Counter((r.transaction_id, r.customer_id, r.transaction_date.isoformat(), r.rolling_count) for r in got)
    assert got_c == _brute_velocity(rows)


def test_rolling_velocity_unchanged_by_partitioning(spark):
    df = txns(spark, _velocity_rows(7, 800))
    a = Counter(tuple(r) for r in rolling_velocity(df, num_partitions=2).collect())
    b = Counter(tuple(r) for r in rolling_velocity(df.repartition(13), num_partitions=23).collect())
    assert a == b


def _np_quantile(values, p):
    return float(np.quantile(np.array(values, dtype=float), p))


@pytest.mark.parametrize("parts", [1, 7, 32])
def test_exact_quantiles_match_numpy(spark, parts):
    rnd = random.Random(parts)
    rows = []
    for i in range(900):
        g = rnd.choice(["POS", "POS", "POS", "ACH", None])
        amount = Decimal(rnd.randint(-500, 10**6)) / 100
        rows.append(txn(f"T{i}", ttype=g, amount=str(amount)))
    rows += [txn("S1", ttype="Solo", amount="42.00"), txn("N1", ttype="ACH", amount=None)]
    df = txns(spark, rows)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
    got = exact_quantiles(df.repartition(parts), "amount_cad", probs, ["transaction_type"]).collect()
    groups = defaultdict(list)
    for r in rows:
        if r[5] is not None:
            groups[r[3]].append(float(r[5]))
    assert {r.transaction_type for r in got} == set(groups)
    for r in got:
        vals = groups[r.transaction_type]
        assert r.n == len(vals)
        for i, p in enumerate(probs):
            assert float(r[f"q{i}"]) == pytest.approx(_np_quantile(vals, p), rel=1e-12, abs=1e-9)


def test_exact_global_quantile_of_empty_input(spark):
    df = txns(spark, [txn("T1", amount=None)])
    r = exact_quantiles(df, "amount_cad", [0.5]).collect()
    assert len(r) == 1 and r[0].q0 is None


def test_approx_quantiles_within_rank_error(spark):
    rows = [txn(f"T{i}", amount=f"{i}.00") for i in range(5000)]
    r = approx_quantiles(txns(spark, rows), "amount_cad", [0.25, 0.75], accuracy=10000).collect()[0]
    assert abs(r.q0 - 1249.75) <= 5000 * 0.001 + 1
    assert abs(r.q1 - 3749.25) <= 5000 * 0.001 + 1


def test_checkpoint_dir_is_shared(spark):
    assert spark.sparkContext.getCheckpointDir()
    df = txns(spark, [txn("T1")]).select(F.lit(1).alias("x"))
    assert df.count() == 1


def test_exact_quantiles_with_a_hot_value(spark):
    # A third of the rows share one amount; quantiles must stay exact.
    rows = [txn(f"H{i}", amount="9500.00") for i in range(600)] + [txn(f"T{i}", amount=f"{i}.00") for i in range(1200)]
    probs = [0.1, 0.5, 0.9, 0.99]
    got = exact_quantiles(txns(spark, rows).repartition(12), "amount_cad", probs).collect()[0]
    vals = [float(r[5]) for r in rows]
    for i, p in enumerate(probs):
        assert float(got[f"q{i}"]) == pytest.approx(_np_quantile(vals, p), abs=1e-9)


def test_quantiles_and_joins_agree_beyond_the_broadcast_bound(spark, monkeypatch):
    rows = [txn(f"T{i}", ttype=t, amount=f"{i * i % 977}.25") for i in range(400) for t in ("POS", None)]
    small = exact_quantiles(txns(spark, rows), "amount_cad", [0.25, 0.9], ["transaction_type"]).collect()
    monkeypatch.setattr("amlwatch.functions.quantiles.held_if_small", lambda df: df)
    large = exact_quantiles(txns(spark, rows), "amount_cad", [0.25, 0.9], ["transaction_type"]).collect()
    assert Counter(small) == Counter(large) and len(small) == 2


def test_velocity_from_daily_counts_equals_the_rolling_counts(spark):
    rnd = random.Random(5)
    rows = [txn(f"T{i}", cid=f"C{rnd.randint(0, 9) // 3}", date=f"2024-02-{rnd.randint(1, 29):02d}") for i in range(150)]
    counts = defaultdict(list)
    for r in rolling_velocity(txns(spark, rows)).collect():
        counts[r.customer_id].append(r.rolling_count)
    for threshold in (1, 5, 9, 14):
        want = {c: (max(n), sum(x >= threshold for x in n)) for c, n in counts.items() if max(n) >= threshold}
        found = velocity_analysis(txns(spark, rows), threshold_count=threshold)
        assert {r.customer_id: (r.max_daily_burst, r.high_velocity_days) for r in found.collect()} == want
