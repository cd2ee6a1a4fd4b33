"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on what its predecessor
kept.  ``run`` writes every stage's result to the shared checkpoint folder, so
that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.llm import decontamination, language, neardup, packing, quality
from amlwatch.llm.tables import read


def beside(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and the whole document, whose columns may have any names."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_document"))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognised language, with lang set to it; texts without a letter go."""
    profiles = language.learn_profiles(docs.where(~language.held_out(3, 1)))
    judged = language.identify_language(beside(docs), profiles).where(F.col("lang_pred") != language.UNDETERMINED)
    return judged.select(F.col("_document").withField("lang", F.col("lang_pred")).alias("_document")).select("_document.*")


def classify_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trees = quality.learn_quality(docs, read(spark, tables_dir, "labels").where(~language.held_out(5, 0)))
    return quality.score_quality(beside(docs), trees).where(F.col("score") >= quality.THRESHOLD).select("_document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; repeated rows count once."""
    groups = neardup.near_duplicates(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items; those with nothing else go."""
    found = decontamination.scan_benchmark(beside(docs), read(spark, tables_dir, "benchmark"), clean=True)
    hit = F.col("n_hit") > 0
    text = F.when(hit, F.col("clean_text")).otherwise(F.col("text"))
    length = F.when(hit, F.length("clean_text")).otherwise(F.col("_document.n_chars"))
    document = F.col("_document").withField("text", text).withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return found.where(~hit | (F.col("n_hit") < F.col("n_words"))).select(document.alias("_document")).select("_document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of every document and their places in training sequences."""
    return packing.pack(packing.token_pieces(docs, packing.tokenizer_file()))


STAGES = [
    ("language", identify_language),
    ("quality", classify_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    docs = read(spark, tables_dir, "documents")
    folder = f"{shared}/corpus-{uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
