"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Rows hash to segments of a ring.  Every shard owns several virtual nodes on it,
and a row belongs to the next node clockwise.  A full shard passes its overflow
on to the following node, so no shard exceeds its capacity, and adding a shard
moves few rows besides those it takes.

Only the count of rows per segment reaches the Spark driver.  It is bounded by
the number of segments, whatever the table's size.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amlwatch.llm.tables import read

SEGMENTS = 1 << 14


def ring(shards: int, virtual_nodes: int, segments: int = SEGMENTS) -> list[tuple[int, int]]:
    """The virtual nodes as sorted (segment, shard) pairs."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}", seed=7) % segments, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def spread(counts: dict[int, int], shards: int, virtual_nodes: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Runs (segment, first rank, end rank, shard, first slot) that place every row.

    With slack 0 the capacities add up to the row count, so the shards' sizes
    differ by one at most.  A positive slack leaves room and moves fewer rows.
    """
    total = sum(counts.values())
    if slack:
        room = [-(-int(total * (1 + slack) + 1) // shards)] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    nodes = ring(shards, virtual_nodes)
    places = [segment for segment, _ in nodes]
    waiting = [(segment, 0, n, bisect_left(places, segment)) for segment, n in sorted(counts.items())]
    runs = []
    while waiting:
        overflow = []
        for segment, first, end, node in waiting:
            shard = nodes[node % len(nodes)][1]
            taken = min(end - first, room[shard] - used[shard])
            if taken:
                runs.append((segment, first, first + taken, shard, used[shard]))
                used[shard] += taken
            if first + taken < end:
                overflow.append((segment, first + taken, end, node + 1))
        waiting = overflow
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's gapless place in its shard.

    Null keys hash like any other value and repeated rows each get a slot.  An
    empty table stays empty.  Input columns named shard or slot are replaced.
    """
    placed = rows.drop("shard", "slot").withColumn("_hash", F.xxhash64(F.col(key)))
    placed = placed.withColumn("_segment", F.pmod("_hash", F.lit(SEGMENTS)).cast("int"))
    counts = {r["_segment"]: r["count"] for r in placed.groupBy("_segment").count().collect()}
    runs = rows.sparkSession.createDataFrame(
        spread(counts, shards, virtual_nodes, slack), "_segment int, _first long, _end long, shard int, _slot long"
    )
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_segment").orderBy("_hash", key)) - 1)
    inside = (ranked["_segment"] == runs["_segment"]) & (ranked["_rank"] >= runs["_first"]) & (ranked["_rank"] < runs["_end"])
    return (
        ranked.join(F.broadcast(runs), inside)
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .drop("_hash", "_segment", "_rank", "_first", "_end", "_slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, with row counts that differ by one at most."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
