"""Risk of in-hospital death for cancer admissions (logistic regression).

Features: age band, sex and cancer type (one-hot, unseen values kept in an
extra slot), the stay in days (log scale, with a flag when unknown) and
whether intensive care was used.  The label is MORTE: '1' died, '0' did not;
admissions without a valid label are left out of training and evaluation.

The held-out set is chosen by a hash of the whole fact row, not by a random
draw, so the split does not depend on partitioning or retries and repeated
copies of one admission land on the same side.  Training and scoring are
Spark ML stages: the fit is a distributed optimisation over partitions and
scoring is a projection, so both grow with the data, not with the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("age_band", "SEXO", "cancer_type")
NUMERIC = ("log_stay", "stay_unknown", "icu_used")
HELD_OUT_BUCKETS = 5


def model_rows(fact: DataFrame) -> DataFrame:
    """Labelled fact rows with the model's input columns and a held-out flag."""
    labelled = fact.where(F.col("MORTE").isin("0", "1"))
    stay = F.col("DIAS_PERM")
    return labelled.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(stay, F.lit(0)), F.lit(0)).cast("double")).alias("log_stay"),
        stay.isNull().cast("double").alias("stay_unknown"),
        (F.coalesce(F.col("icu_days"), F.lit(0)) > 0).cast("double").alias("icu_used"),
        (F.col("MORTE") == "1").cast("double").alias("label"),
        (F.abs(F.xxhash64(*fact.columns)) % HELD_OUT_BUCKETS == 0).alias("held_out"))


def pipeline(reg_param: float = 0.01) -> Pipeline:
    index = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
             for c in CATEGORICAL]
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                           outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100)
    return Pipeline(stages=[*index, onehot, assemble, model])


def fit(rows: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    return pipeline(reg_param).fit(rows.where(~F.col("held_out")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``risk``, the predicted probability of death."""
    return (model.transform(rows)
            .withColumn("risk", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability",
                  *[f"{c}_idx" for c in CATEGORICAL], *[f"{c}_vec" for c in CATEGORICAL]))


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Held-out report: one row per measure (counts, areas, log losses, coefficients)."""
    spark = rows.sparkSession
    test = score(model, rows.where(F.col("held_out")))
    raw = model.transform(rows.where(F.col("held_out")))
    roc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(raw)
    pr = BinaryClassificationEvaluator(metricName="areaUnderPR").evaluate(raw)
    eps = 1e-12
    p = F.least(F.greatest(F.col("risk"), F.lit(eps)), F.lit(1 - eps))
    stats = (test.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("deaths"),
                      F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("ll"))
             .first())
    train = rows.where(~F.col("held_out")).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    rate = min(max(train["rate"] or 0.0, eps), 1 - eps)
    deaths = stats["deaths"] or 0.0
    n = stats["n"] or 0
    baseline = (-(deaths * math.log(rate) + (n - deaths) * math.log(1 - rate)) / n) if n else None
    lr = model.stages[-1]
    measures = [("train_rows", float(train["n"])), ("held_out_rows", float(n)),
                ("held_out_deaths", float(deaths)), ("area_under_roc", roc), ("area_under_pr", pr),
                ("log_loss", stats["ll"]), ("baseline_log_loss", baseline), ("intercept", lr.intercept)]
    names = _feature_names(model)
    measures += [(f"coefficient:{name}", float(w)) for name, w in zip(names, lr.coefficients.toArray())]
    return spark.createDataFrame(measures, "measure string, value double")


def _feature_names(model: PipelineModel) -> list[str]:
    names = []
    for stage, col in zip(model.stages[:len(CATEGORICAL)], CATEGORICAL):
        labels = list(stage.labels)
        names += [f"{col}={v}" for v in labels]
        names.append(f"{col}=<other>")
    return names + list(NUMERIC)
