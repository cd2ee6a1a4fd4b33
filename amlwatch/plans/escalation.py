"""Jobs that learn from analysts' decisions and rank newly flagged transactions for review."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.operators import escalation
from amlwatch.session import join_path, new_work_dir
from amlwatch.sources.tables import read_customers, read_txns, table_path


def train_escalation_model(spark: SparkSession, tables_dir: str, cutoff: dt.datetime, model_path: str) -> PipelineModel:
    """Learn from the decisions and transactions known at ``cutoff``, and store the model."""
    flagged = read_txns(spark, tables_dir).where((F.col("loaded_at") < F.lit(cutoff)) & F.col("is_flagged"))
    decided = spark.read.parquet(table_path(tables_dir, "dispositions")).where(F.col("decided_at") < F.lit(cutoff))
    features = escalation.flagged_features(flagged, read_customers(spark, tables_dir))
    model = escalation.train(features, escalation.latest_outcomes(decided))
    model.write().overwrite().save(model_path)
    return model


def score_flagged_transactions(spark: SparkSession, tables_dir: str, since: dt.datetime, model_path: str, log_path: str) -> DataFrame:
    """Score the transactions first loaded at or after ``since`` with a stored model.

    Writes every score with the feature values behind it to ``log_path``, and returns that table.
    """
    features = escalation.flagged_features(read_txns(spark, tables_dir), read_customers(spark, tables_dir))
    new = features.where(F.col("first_loaded") >= F.lit(since))
    escalation.score(new, PipelineModel.load(model_path)).write.mode("overwrite").parquet(log_path)
    return spark.read.parquet(log_path)


def escalation_scores(spark: SparkSession, tables_dir: str, cutoff: dt.datetime, out_dir: str | None = None) -> DataFrame:
    """Train on what was known at ``cutoff`` and score what was flagged since, likeliest escalations first."""
    out_dir = out_dir or new_work_dir(spark, "escalation_scores")
    model_path = join_path(out_dir, "model")
    train_escalation_model(spark, tables_dir, cutoff, model_path)
    scored = score_flagged_transactions(spark, tables_dir, cutoff, model_path, join_path(out_dir, "scores"))
    return scored.select("transaction_id", "escalation_score").orderBy(F.desc("escalation_score"), "transaction_id")
