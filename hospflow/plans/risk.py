"""In-hospital death risk of cancer admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.operators import model, risk
from hospflow.plans.silver import silver_from_raw


def in_hospital_death_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the death-risk model on the cancer fact and report it on held-out admissions."""
    rows = risk.model_rows(model.cancer_fact(silver_from_raw(spark, sf_dir))).cache()
    fitted = risk.fit(rows)
    report = risk.evaluate(fitted, rows)
    rows.unpersist()
    return report
