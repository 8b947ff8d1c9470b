"""Churn propensity of paying plans: a logistic regression trained with
Spark ML on the usage export's churn label.

Features: one-hot hub, tier and country, tenure, log tenure and log MRR.
Training and scoring are distributed (Spark ML aggregates gradients across
partitions).  Rows are split for evaluation by a hash of their identifying
columns, never by label, so the held-out set is reproducible.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import lower_trim, upper_trim

CATEGORICAL = ["hub_key", "tier_key", "country_key"]
NUMERIC = ["months", "log_months", "log_mrr"]


def paying_plans(usage: DataFrame) -> DataFrame:
    """Paid plans of the parsed usage export with model features."""
    mrr, months = F.col("monthly_recurring_revenue"), F.col("months_active")
    paid = usage.filter((F.col("stage") == "Paid") & mrr.isNotNull() & months.isNotNull())
    return paid.select(
        "customer_id", "hub", "tier", "churned",
        F.coalesce(lower_trim("hub"), F.lit("unknown")).alias("hub_key"),
        F.coalesce(lower_trim("tier"), F.lit("unknown")).alias("tier_key"),
        F.coalesce(upper_trim("country"), F.lit("UNKNOWN")).alias("country_key"),
        months.alias("months"),
        F.log1p(F.greatest(months, F.lit(0.0))).alias("log_months"),
        F.log1p(F.greatest(mrr, F.lit(0.0))).alias("log_mrr"),
        (F.abs(F.xxhash64("customer_id", "hub", "tier", "country", "monthly_recurring_revenue",
                          "months_active")) % 4 == 0).alias("held_out"))


def _pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=idx + [enc, vec, lr])


def fit(plans: DataFrame) -> PipelineModel:
    """Fit on labelled rows outside the held-out quarter."""
    train = plans.filter(F.col("churned").isNotNull() & ~F.col("held_out")).withColumn(
        "label", F.col("churned").cast("double"))
    return _pipeline().fit(train)


def score(model: PipelineModel, plans: DataFrame) -> DataFrame:
    """Churn probability for every paying plan."""
    scored = model.transform(plans)
    return scored.select("customer_id", "hub", "tier",
                         vector_to_array("probability")[1].alias("churn_probability"))


def holdout_auc(model: PipelineModel, plans: DataFrame) -> float:
    """Area under the ROC curve on the held-out labelled rows."""
    test = plans.filter(F.col("churned").isNotNull() & F.col("held_out")).withColumn(
        "label", F.col("churned").cast("double"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(model.transform(test))
