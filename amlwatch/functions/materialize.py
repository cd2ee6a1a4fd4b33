"""Materialising an intermediate result in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HELD_ROWS = 100_000


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to reliable storage, with its partitions and row order kept.

    Operators that read one sorted, range-partitioned result in several places
    (partition-level counts and the rows themselves) need every reader to see
    the very same partitions.  Two separate range shuffles would sample their
    bounds independently, so the result is checkpointed: every branch then
    scans the same files, and a lost executor costs a re-read, not a
    recomputation with different bounds.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        shared = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not shared:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(shared)
    return df.checkpoint(eager=True)


def held_if_small(df: DataFrame, max_rows: int = MAX_HELD_ROWS) -> DataFrame:
    """``df`` computed once and marked for broadcast if it has at most ``max_rows`` rows.

    A larger result is returned as it came, for Spark to join by a shuffle.
    """
    rows = df.limit(max_rows + 1).collect()
    return df if len(rows) > max_rows else F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
