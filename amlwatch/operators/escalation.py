"""Which flagged transactions analysts are likely to escalate.

A logistic regression learns from past decisions.  Its features describe the
transaction, its customer and how many of the customer's transactions were
flagged in the same and the previous month.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amlwatch import config
from amlwatch.functions.columns import as_flag, is_cash, utc_date
from amlwatch.operators.loading import standard_type
from amlwatch.operators.risk import distinct_customers

FEATURES = (
    "amount_log", "cash", "high_risk_country", "structuring", "round_amount",
    "flagged_this_month_log", "flagged_last_month_log", "pep", "rated_high",
)
OUTCOMES = {config.STATUS_ESCALATED: 1.0, config.STATUS_CLOSED: 0.0}


def _from_high_risk_country() -> Column:
    """Whether the country is high-risk; wire texts begin with its name in capitals."""
    country = F.lower("counterparty_country")
    return reduce(or_, [F.startswith(country, F.lit(name.lower())) for name in config.HIGH_RISK_COUNTRIES])


def _feature_values() -> dict[str, Column]:
    log = lambda value: F.log1p(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)).cast("double"))
    flag = lambda condition: as_flag(condition).cast("double")
    return {
        "amount_log": log("amount_cad"),
        "cash": flag(is_cash(standard_type())),
        "high_risk_country": flag(_from_high_risk_country()),
        "structuring": flag(F.col("flag_reason") == config.REASON_STRUCTURING),
        "round_amount": flag(F.col("flag_reason") == config.REASON_ROUND_AMOUNT),
        "flagged_this_month_log": log("this_month"),
        "flagged_last_month_log": log("last_month"),
        "pep": flag(F.col("is_pep")),
        "rated_high": flag(F.lower("risk_rating") == "high"),
    }


def latest_outcomes(dispositions: DataFrame) -> DataFrame:
    """(transaction_id, outcome) where the latest decision escalated (1) or closed (0) the case."""
    latest = dispositions.groupBy("transaction_id").agg(F.max(F.struct("decided_at", "status")).alias("_latest"))
    outcome = F.create_map(*[F.lit(x) for pair in OUTCOMES.items() for x in pair])[F.col("_latest.status")]
    return latest.select("transaction_id", outcome.alias("outcome")).where("outcome IS NOT NULL")


def _latest_flagged(txns: DataFrame) -> DataFrame:
    """The latest flagged record of each transaction that has one, its load month and when any record of it was first loaded."""
    record = F.struct("customer_id", "transaction_type", "amount_cad", "counterparty_country", "flag_reason")
    # Most rows are not flagged: only their ids and times are shuffled.
    latest = txns.groupBy("transaction_id").agg(
        F.max(F.when(F.col("is_flagged"), F.struct("loaded_at", record.alias("record")))).alias("_latest"), F.min("loaded_at").alias("first_loaded")
    )
    loaded = utc_date("_latest.loaded_at")
    return latest.where("_latest IS NOT NULL").select(
        "transaction_id", "first_loaded", "_latest.record.*", (F.year(loaded) * 12 + F.month(loaded)).alias("month")
    )


def flagged_features(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """(transaction_id, first_loaded, features) for each flagged transaction, by its latest flagged record.

    Unknown customers and missing values give neutral features, never a missing row.
    """
    flagged = _latest_flagged(txns)
    # The history needs no first load, so that the other rows can stay out of it.
    counts = _latest_flagged(txns.where("is_flagged")).groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("this_month"))
    later = counts.select("customer_id", (F.col("month") + 1).alias("month"), F.col("this_month").alias("last_month"))
    history = counts.unionByName(later, allowMissingColumns=True).groupBy("customer_id", "month").agg(
        F.sum("this_month").alias("this_month"), F.sum("last_month").alias("last_month")
    )
    known = distinct_customers(customers).select("customer_id", "is_pep", "risk_rating")
    described = flagged.join(history, ["customer_id", "month"], "left").join(known, "customer_id", "left")
    return described.select("transaction_id", "first_loaded", *[value.alias(name) for name, value in _feature_values().items()])


def train(features: DataFrame, outcomes: DataFrame) -> PipelineModel:
    """A model of escalation from the decided ones among the ``features`` rows.

    One neutral row of each outcome is added, so that a model exists even before the first decision.
    """
    schema = ", ".join(f"{name} double" for name in ("outcome", *FEATURES))
    neutral = features.sparkSession.createDataFrame([(outcome, *[0.0] * len(FEATURES)) for outcome in OUTCOMES.values()], schema)
    rows = features.join(outcomes, "transaction_id").select("outcome", *FEATURES).unionByName(neutral)
    model = LogisticRegression(labelCol="outcome", regParam=0.001, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), model]).fit(rows)


def score(features: DataFrame, model: PipelineModel) -> DataFrame:
    """``features`` with escalation_score, the probability of an escalation."""
    scored = model.transform(features).withColumn("escalation_score", vector_to_array("probability")[1])
    return scored.select(*features.columns, "escalation_score")
