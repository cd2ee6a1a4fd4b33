"""Exact deduplication of a growing corpus by a stateful stream.

The stream reads document files as they arrive.  Its disk-backed state holds,
for every digest ever seen, how many rows have it, the largest doc_id among
them and where that row's content lies.  State never expires, and a restart
resumes from the checkpoint.  Wherever a digest was met more than once, the
whole texts are compared, so that a digest shared by different texts does no harm.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.llm.tables import read
from amlwatch.llm.urlfilter import LOWER, UPPER
from amlwatch.session import new_work_dir
from amlwatch.streaming.state import state_on_disk


def normalised() -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(digest, place, text) for each row of a file source; place holds doc_id, file and row number."""
    source = docs.metadataColumn("_metadata")
    place = F.struct("doc_id", source["file_path"].alias("file"), source["row_index"].alias("row"))
    return docs.select(digest(normalised()).alias("digest"), place.alias("place"), normalised().alias("text"))


def take_in(spark: SparkSession, path: str, checkpoint: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Read the files of ``path`` that are new since the last call, and return the groups known so far.

    The groups (digest, place, group_size) are read from the state in
    ``checkpoint``.  ``path`` is a folder or a pattern of Parquet files with
    doc_id and text.
    """
    stream = spark.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    groups = located(stream, digest).groupBy("digest").agg(F.max("place").alias("place"), F.count("*").alias("group_size"))
    with state_on_disk(spark):
        query = groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.digest", F.col("value").getField("max").alias("place"), F.col("value").getField("count").alias("group_size"))


def mark_duplicates(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for each row of ``docs`` that ``groups`` cover.

    ``docs`` are the files that ``take_in`` has read.  Of equal texts the row
    with the largest doc_id stays; a null id is the smallest, and of rows with
    the same id the last one stays.  Null and empty texts are equal.
    """
    rows = located(docs, digest)
    # A group's texts are all equal if its first and last are; copies combine before the shuffle.
    ends = rows.groupBy("digest").agg(F.min("text").alias("first"), F.max("text").alias("last"))
    shared = ends.where("first != last").select("digest")
    keepers = groups.withColumnRenamed("place", "keeper")
    if shared.isEmpty():
        found = rows.join(keepers, "digest")
    else:
        apart = rows.join(shared, "digest")
        regrouped = apart.groupBy("digest", "text").agg(F.max("place").alias("keeper"), F.count("*").alias("group_size"))
        found = rows.join(keepers.join(shared, "digest", "left_anti"), "digest").unionByName(apart.join(regrouped, ["digest", "text"]))
    kept = F.col("place") == F.col("keeper")
    return found.select("place.doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), "digest")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    groups = take_in(spark, f"{tables_dir}/{{documents}}.parquet", new_work_dir(spark, "exact"))
    return mark_duplicates(read(spark, tables_dir, "documents"), groups).withColumnRenamed("digest", "text_sha256")
