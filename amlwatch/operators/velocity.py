"""Rolling transaction velocity per customer.

For every dated transaction, ``rolling_count`` is the number of the
customer's rows dated in the ``window_days - 1`` days before it, plus the
row's position among the customer's rows of the same day (ordered by
``transaction_id``).  Days 0, 0, 6, 6, 7 therefore count 1, 2, 3, 4, 3.

A window partitioned by customer would put a very active customer, which can
own a large share of the feed, into a single task.  Instead the rows are
range-partitioned on (customer, day, id), so a hot customer spreads over many
partitions, and each partition computes the counts it can see locally with a
vectorised kernel.  Only the first customer of a partition can have rows in
earlier partitions that fall into its window; those corrections come from a
per-partition summary and form a table of at most ``window_days`` rows per
partition, which is broadcast back.  The data is shuffled once and
checkpointed once, so both passes read the very same partitions; the rows
feeding the corrections are picked by a broadcast semi-join before they are
counted, so no per-(customer, day) table of the whole feed is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amlwatch import config
from amlwatch.functions.columns import strict_date
from amlwatch.functions.materialize import checkpointed

_OUT = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("_day", T.IntegerType()),
        T.StructField("_pid", T.IntegerType()),
        T.StructField("_local", T.LongType()),
    ]
)


def _local_counts(window_days: int):
    """Per-partition kernel over rows sorted by (customer, day, id).

    Yields, per row, the count of same-customer rows of this partition dated in
    [day - window_days + 1, day - 1] plus the row's position within its day.
    State carried between Arrow batches is the last customer's per-day counts
    of the trailing window, never rows.  A closure, so it is shipped to the
    Python workers by value.
    """
    span = window_days - 1

    def kernel(batches):
        carry_set = False
        carry_cid = None
        carry_days: dict[int, int] = {}
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            cid = pdf["customer_id"].to_numpy(dtype=object)
            day = pdf["_day"].to_numpy(dtype=np.int64)
            new_block = np.ones(n, dtype=bool)
            if n > 1:
                new_block[1:] = np.array([a != b for a, b in zip(cid[1:], cid[:-1])], dtype=bool)
            gid = np.cumsum(new_block) - 1
            base = day.min()
            key = gid.astype(np.int64) * (1 << 32) + (day - base)
            first_same = np.searchsorted(key, key, side="left")
            first_prior = np.searchsorted(key, key - span, side="left")
            idx = np.arange(n, dtype=np.int64)
            counts = (first_same - first_prior) + (idx - first_same + 1)

            if carry_set and cid[0] == carry_cid and carry_days:
                head = gid == 0
                for d, c in carry_days.items():
                    counts[head & (day >= d) & (day <= d + span)] += c

            last = gid == gid[-1]
            last_day = int(day[-1])
            days_u, days_n = np.unique(day[last & (day >= last_day - span)], return_counts=True)
            fresh = {int(d): int(c) for d, c in zip(days_u, days_n)}
            if carry_set and cid[-1] == carry_cid and gid[-1] == 0:
                for d, c in fresh.items():
                    carry_days[d] = carry_days.get(d, 0) + c
            else:
                carry_days = fresh
            carry_days = {d: c for d, c in carry_days.items() if d >= last_day - span}
            carry_cid = cid[-1]
            carry_set = True

            yield pd.DataFrame(
                {
                    "transaction_id": pdf["transaction_id"],
                    "customer_id": pdf["customer_id"],
                    "_day": pdf["_day"],
                    "_pid": pdf["_pid"],
                    "_local": counts,
                }
            )

    return kernel


def rolling_velocity(
    txns: DataFrame,
    window_days: int = config.VELOCITY_WINDOW_DAYS,
    num_partitions: int | None = None,
) -> DataFrame:
    """``transaction_id, customer_id, transaction_date, rolling_count`` per dated row.

    Rows whose ``transaction_date`` is not a strict ``yyyy-MM-dd`` date are
    left out; repeats are kept and take consecutive positions.
    """
    spark = txns.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        txns.select("transaction_id", "customer_id", F.unix_date(strict_date("transaction_date")).alias("_day"))
        .where(F.col("_day").isNotNull())
    )
    # Materialised once, so the kernel and the partition summaries below see
    # the same partitions in the same order.
    ranked = checkpointed(
        rows.repartitionByRange(n_parts, "customer_id", "_day", "transaction_id").sortWithinPartitions(
            "customer_id", "_day", "transaction_id"
        )
    ).withColumn("_pid", F.spark_partition_id())
    local = ranked.mapInPandas(_local_counts(window_days), schema=_OUT)

    # First (customer, day) of each partition: one row per partition.
    firsts = (
        ranked.groupBy("_pid")
        .agg(F.min(F.struct("customer_id", "_day")).alias("_f"))
        .select(F.col("_pid").alias("_p"), F.col("_f.customer_id").alias("_c"), F.col("_f._day").alias("_d0"))
    )
    # Only the head customer of a partition can have rows in earlier partitions
    # inside its window, all dated d0 - span .. d0.  Probe those days: at most
    # window_days rows per partition, so the probe is broadcast.
    span = window_days - 1
    probe = firsts.select("_p", "_c", "_d0", F.explode(F.sequence(F.lit(0), F.lit(span))).alias("_j")).withColumn(
        "_x", F.col("_d0") - F.col("_j")
    )
    # Keep just the rows some later partition probes (one key row per customer
    # and day, with the last probing partition), then count them per partition.
    keys = probe.groupBy("_c", "_x").agg(F.max("_p").alias("_pmax"))
    probed = ranked.join(
        F.broadcast(keys),
        ranked["customer_id"].eqNullSafe(keys["_c"]) & (ranked["_day"] == keys["_x"]) & (ranked["_pid"] < keys["_pmax"]),
        "left_semi",
    )
    g = probed.groupBy("_pid", "customer_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    # Rows of (customer, day) in partitions before each probing partition: a
    # running sum over the counts and probes interleaved in partition order,
    # so no count is paired with every probe of a day spread over partitions.
    marks = g.select(
        F.col("customer_id").alias("_c"), F.col("_day").alias("_x"), F.col("_pid").alias("_q"),
        F.lit(1).alias("_kind"), "_n", F.lit(None).cast("int").alias("_p"), F.lit(None).cast("int").alias("_d0"),
    ).unionByName(
        probe.select(
            "_c", "_x", F.col("_p").alias("_q"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_n"),
            "_p", "_d0",
        )
    )
    earlier = Window.partitionBy("_c", "_x").orderBy("_q", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        marks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .where(F.col("_kind") == 0)
        .select("_p", "_c", "_d0", "_x", F.col("_before").alias("_n"))
    )
    # Row of the head customer dated d0 + k: earlier rows dated d0 + k - span .. d0.
    sums = matched.groupBy("_p", "_c", "_d0").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("_x") >= F.col("_d0") + (k - span), F.col("_n"))), F.lit(0)).alias(f"_k{k}")
            for k in range(span + 1)
        ]
    )
    corrections = sums.select(
        F.col("_p").alias("_pid"),
        "_c",
        F.explode(
            F.array(
                *[F.struct((F.col("_d0") + k).alias("_cd"), F.col(f"_k{k}").alias("_corr")) for k in range(span + 1)]
            )
        ).alias("_k"),
    ).select("_pid", "_c", F.col("_k._cd").alias("_cd"), F.col("_k._corr").alias("_corr"))
    corrections = corrections.where(F.col("_corr") > 0)

    # Corrections hold at most window_days rows per partition.
    out = local.join(
        F.broadcast(corrections),
        (local["_pid"] == corrections["_pid"])
        & local["customer_id"].eqNullSafe(corrections["_c"])
        & (local["_day"] == corrections["_cd"]),
        "left",
    )
    return out.select(
        local["transaction_id"],
        local["customer_id"],
        F.date_from_unix_date(local["_day"]).alias("transaction_date"),
        (local["_local"] + F.coalesce(corrections["_corr"], F.lit(0))).cast("long").alias("rolling_count"),
    )


def daily_velocity(txns: DataFrame, window_days: int = config.VELOCITY_WINDOW_DAYS) -> DataFrame:
    """Per customer and day with dated rows: their number, and the largest rolling count that day.

    A customer has at most one row per calendar day here, however active they
    are, so the window over them stays small.
    """
    window = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(1 - window_days, 0)
    return (
        txns.select("customer_id", F.unix_date(strict_date("transaction_date")).alias("_day"))
        .where(F.col("_day").isNotNull())
        .groupBy("customer_id", "_day")
        .agg(F.count(F.lit(1)).alias("day_transactions"))
        .withColumn("peak_rolling_count", F.sum("day_transactions").over(window))
    )


def velocity_analysis(
    txns: DataFrame,
    window_days: int = config.VELOCITY_WINDOW_DAYS,
    threshold_count: int = config.VELOCITY_THRESHOLD_COUNT,
) -> DataFrame:
    """Customers whose rolling count reaches ``threshold_count``.

    ``max_daily_burst`` is the largest such count and ``high_velocity_days``
    the number of rows that reached it (rows, not distinct days).
    """
    # A day's rolling counts are consecutive numbers that end at its peak.
    reached = F.least(F.col("day_transactions"), F.col("peak_rolling_count") - threshold_count + 1)
    return (
        daily_velocity(txns, window_days)
        .where(F.col("peak_rolling_count") >= threshold_count)
        .groupBy("customer_id")
        .agg(F.max("peak_rolling_count").alias("max_daily_burst"), F.sum(reached).alias("high_velocity_days"))
        .orderBy(F.col("max_daily_burst").desc(), F.col("customer_id"))
    )


def velocity_alerts(
    txns: DataFrame,
    window_days: int = config.VELOCITY_WINDOW_DAYS,
    threshold_count: int = config.VELOCITY_THRESHOLD_COUNT,
) -> DataFrame:
    """One alert per customer and day on which the rolling count reached ``threshold_count``.

    ``day_transactions`` is the customer's dated rows that day and
    ``peak_rolling_count`` the largest rolling count reached that day.
    """
    return (
        daily_velocity(txns, window_days)
        .where(F.col("peak_rolling_count") >= threshold_count)
        .select(
            "customer_id", F.date_from_unix_date("_day").alias("alert_date"), "day_transactions", "peak_rolling_count"
        )
        .orderBy("alert_date", "customer_id")
    )
