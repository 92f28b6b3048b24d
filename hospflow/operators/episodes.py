"""Continuous hospital stays put together from admissions that share a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hospflow.functions import codes


def care_episodes(silver: DataFrame) -> DataFrame:
    """One row per continuous stay of a patient, over admissions linked by common days.

    Admissions without a patient key or a valid stay are left out.  Stays are found on one row per patient and
    admission day (the latest discharge of that day), so the window over a patient is bounded by the calendar however
    many admissions share a key; the admissions then join the stay of their day.
    """
    stays = (silver.withColumn("patient_id", codes.patient_id())
             .where(F.col("patient_id").isNotNull() & (F.col("DT_SAIDA") >= F.col("DT_INTER")))
             .select("patient_id", "DT_INTER", "DT_SAIDA", "N_AIH", "CNES",
                     F.coalesce(codes.is_cancer(), F.lit(False)).alias("cancer"),
                     F.coalesce(F.col("MORTE") == "1", F.lit(False)).alias("died")))
    in_time = Window.partitionBy("patient_id").orderBy("DT_INTER")
    reached = F.max("last_day").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reached.isNull() | (F.col("DT_INTER") > reached), F.col("DT_INTER"))
    days = (stays.groupBy("patient_id", "DT_INTER").agg(F.max("DT_SAIDA").alias("last_day"))
            .withColumn("opens", opens)
            .select("patient_id", "DT_INTER", F.max("opens").over(in_time).alias("start_date")))
    return (stays.join(days, ["patient_id", "DT_INTER"])
            .groupBy("patient_id", "start_date")
            .agg(F.max("DT_SAIDA").alias("end_date"), F.count_distinct("N_AIH").alias("admissions"),
                 F.count_distinct("CNES").alias("hospitals"), F.max("cancer").alias("cancer"),
                 F.max("died").alias("died"))
            .select("patient_id", "start_date", "end_date", F.date_diff("end_date", "start_date").alias("days"),
                    "admissions", "hospitals", "cancer", "died"))
