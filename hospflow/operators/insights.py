"""Analyses of the cancer fact.

Each analysis is one aggregation over the fact (partial aggregation before
the shuffle, so a hot hospital or state costs no more than any other), with
windows applied only to the small aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

READMISSION_DAYS = 30
TOP_HOSPITALS = 5


def _ratio(num, den):
    return F.when(den != 0, num / den)


def mean_stay_by_cancer(fact: DataFrame) -> DataFrame:
    """Admissions and mean billed days / days of stay per cancer type."""
    return fact.groupBy("cancer_type").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg("QT_DIARIAS").alias("mean_billed_days"),
        F.avg("DIAS_PERM").alias("mean_stay_days"))


def patients_by_sex_over_time(fact: DataFrame) -> DataFrame:
    """Distinct patients per cancer type, sex and admission year."""
    return (fact.groupBy("cancer_type", "SEXO", F.year("DT_INTER").alias("year"))
            .agg(F.count_distinct("patient_id").alias("patients")))


def age_bands_by_cancer(fact: DataFrame) -> DataFrame:
    """Admissions and distinct patients per cancer type and age band."""
    return fact.groupBy("cancer_type", "age_band").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_distinct("patient_id").alias("patients"))


def cancer_by_race(fact: DataFrame) -> DataFrame:
    """Admissions per cancer type and race/colour code."""
    return fact.groupBy("cancer_type", "RACA_COR").agg(F.count(F.lit(1)).alias("admissions"))


def icu_patients_by_age_band(fact: DataFrame) -> DataFrame:
    """Distinct patients with intensive-care days per cancer type and age band."""
    return (fact.where(F.col("icu_days") > 0).groupBy("cancer_type", "age_band")
            .agg(F.count_distinct("patient_id").alias("patients")))


def cancer_share_by_state(fact: DataFrame) -> DataFrame:
    """Admissions per state and cancer type with shares within state and cancer."""
    counts = fact.groupBy("UF", "cancer_type").agg(F.count(F.lit(1)).alias("admissions"))
    by_state = F.sum("admissions").over(Window.partitionBy("UF"))
    by_cancer = F.sum("admissions").over(Window.partitionBy("cancer_type"))
    return counts.select("UF", "cancer_type", "admissions",
                         (F.col("admissions") * 100.0 / by_state).alias("pct_of_state"),
                         (F.col("admissions") * 100.0 / by_cancer).alias("pct_of_cancer"))


def home_treatment_by_state(fact: DataFrame) -> DataFrame:
    """Share of admissions treated in the patient's own municipality, per patient state."""
    known = F.col("MUNIC_RES").isNotNull() & F.col("MUNIC_MOV").isNotNull()
    out = fact.groupBy("UF_RES").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count(F.when(known, 1)).alias("known"),
        F.count(F.when(known & (F.col("MUNIC_RES") == F.col("MUNIC_MOV")), 1)).alias("home"))
    return out.withColumn("home_share", _ratio(F.col("home").cast("double"), F.col("known")))


def monthly_admissions(silver: DataFrame) -> DataFrame:
    """Admissions and billed days per hospital state and admission month."""
    return (silver.groupBy("UF", F.trunc("DT_INTER", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.sum("QT_DIARIAS").cast("bigint").alias("billed_days")))


def cancer_deaths_by_state(fact: DataFrame) -> DataFrame:
    """In-hospital deaths and death rate per hospital state and cancer type."""
    out = fact.groupBy("UF", "cancer_type").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count(F.when(F.col("MORTE") == "1", 1)).alias("deaths"))
    return out.withColumn("death_rate", F.col("deaths") / F.col("admissions"))


ROLLUP_LEVELS = {0: "detail", 1: "state_year", 3: "state", 7: "all"}


def cancer_rollup_state_year(fact: DataFrame) -> DataFrame:
    """Admissions and billed days with subtotals by state and year, state, and overall.

    A single ``rollup`` computes all four levels in one aggregation;
    ``grouping_id`` tells a subtotal from a NULL-valued group.
    """
    gid = F.grouping_id("UF", "year", "cancer_type")
    level = F.create_map(*[x for k, v in ROLLUP_LEVELS.items() for x in (F.lit(k), F.lit(v))])[gid]
    return (fact.withColumn("year", F.year("DT_INTER"))
            .rollup("UF", "year", "cancer_type")
            .agg(level.alias("level"), F.count(F.lit(1)).alias("admissions"),
                 F.sum("QT_DIARIAS").cast("bigint").alias("billed_days"))
            .select("level", "UF", "year", "cancer_type", "admissions", "billed_days"))


def top_hospitals_by_state(fact: DataFrame, top: int = TOP_HOSPITALS) -> DataFrame:
    """The ``top`` hospitals by cancer admissions in each state (ties by CNES)."""
    counts = (fact.where(F.col("CNES").isNotNull()).groupBy("UF", "CNES")
              .agg(F.count(F.lit(1)).alias("admissions")))
    order = Window.partitionBy("UF").orderBy(F.col("admissions").desc(), F.col("CNES").asc())
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("UF", "rank", "CNES", "admissions"))


def approx_distinct_patients_by_state(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per hospital state.

    Sketches merge across partitions, so the cost is one small aggregate
    state per (task, state) however many rows a state holds.
    """
    return fact.groupBy("UF").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_est"))


def approx_stay_quantiles_by_cancer(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of billed days per cancer type."""
    q = F.percentile_approx("QT_DIARIAS", [0.5, 0.9], accuracy)
    return (fact.groupBy("cancer_type")
            .agg(F.count("QT_DIARIAS").alias("n"), q.alias("q"))
            .select("cancer_type", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def readmissions_30d(fact: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Share of discharges followed by another admission of the patient within ``days``.

    No pairs of admissions are formed.  A patient's admissions shrink to one
    row per day with the smallest and largest authorisation number, and a
    range window finds both over the days in (discharge, discharge + days]:
    they tell whether any differs from the discharge's own.  The days are cut
    into buckets at least ``days`` long; an admission day near the start of a
    bucket is also copied into the previous one, so every discharge sees its
    whole window while a window never holds more rows than a bucket has days,
    however busy the patient key.

    A discharge is one authorisation number (with a patient and a discharge
    date); should its rows disagree, the smallest (patient, discharge date,
    state, cancer type) is taken.
    """
    bucket_days = max(days, 366)
    known = fact.where(F.col("patient_id").isNotNull() & F.col("N_AIH").isNotNull())
    admissions = (known.where(F.col("DT_INTER").isNotNull())
                  .groupBy("patient_id", F.unix_date("DT_INTER").alias("t"))
                  .agg(F.min("N_AIH").alias("low"), F.max("N_AIH").alias("high")))
    discharges = (known.where(F.col("DT_SAIDA").isNotNull())
                  .groupBy("N_AIH")
                  .agg(F.min(F.struct("patient_id", "DT_SAIDA", "UF", "cancer_type")).alias("d"))
                  .select("N_AIH", "d.patient_id", "d.UF", "d.cancer_type",
                          F.unix_date("d.DT_SAIDA").alias("t")))
    own_bucket = F.floor(F.col("t") / bucket_days)
    back_bucket = F.floor((F.col("t") - days) / bucket_days)
    admission_days = admissions.select(
        "patient_id", "t", F.explode(F.array_distinct(F.array(own_bucket, back_bucket))).alias("bucket"), "low", "high",
        F.lit(False).alias("discharged"))
    discharge_days = discharges.select(
        "patient_id", "t", own_bucket.alias("bucket"), F.lit(None).cast("string").alias("low"),
        F.lit(None).cast("string").alias("high"), F.lit(True).alias("discharged")).distinct()
    window = Window.partitionBy("patient_id", "bucket").orderBy("t").rangeBetween(1, days)
    ahead = (admission_days.unionByName(discharge_days)
             .select("patient_id", "t", "discharged", F.min("low").over(window).alias("low"), F.max("high").over(window).alias("high"))
             .where(F.col("discharged") & F.col("low").isNotNull()))
    other = (F.col("low") != F.col("N_AIH")) | (F.col("high") != F.col("N_AIH"))
    return (discharges.join(ahead, ["patient_id", "t"], "left").groupBy("UF", "cancer_type")
            .agg(F.count(F.lit(1)).alias("discharges"), F.count(F.when(other, 1)).alias("readmitted"))
            .withColumn("rate", F.col("readmitted") / F.col("discharges")))
