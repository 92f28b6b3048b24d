"""The cancer star schema: one fact of cancer admissions and four dimensions.

* The fact keeps one row per cancer admission (ICD-10 C00-C97) with the
  per-admission measures, a patient key, the hospital and the age band.
* Patient and hospital dimensions hold one row per key with the values of the
  latest admission (greatest admission date, NULL lowest, then greatest
  authorisation number), found with ``max_by`` in one partial aggregation.
* The date dimension covers birth and admission dates; the location
  dimension the (patient state, residence, hospital municipality) triples.

Joins are plain equi-joins left to the optimizer: adaptive execution turns a
join into a broadcast when the dimension turns out small at runtime and splits
skewed fact partitions (a hot hospital or patient) otherwise.  Fact rows whose
key is NULL never enter a join, so they cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.functions import codes
from hospflow.functions.typing import parse_int

FACT_COLUMNS = ("N_AIH", "patient_id", "NASC", "SEXO", "RACA_COR", "DT_INTER", "DT_SAIDA", "CNES",
                "UF", "UF_RES", "MUNIC_RES", "MUNIC_MOV", "cancer_type", "DIAG_PRINC", "age_years",
                "age_band", "QT_DIARIAS", "DIAS_PERM", "icu_days", "MORTE", "ANO_CMPT", "MES_CMPT")


def cancer_fact(silver: DataFrame) -> DataFrame:
    """Cancer admissions with patient key, cancer type, age band and ICU days."""
    years = codes.age_years()
    derived = {
        "patient_id": codes.patient_id(),
        "cancer_type": codes.cancer_type(),
        "age_years": years,
        "age_band": codes.age_band(years),
        "icu_days": parse_int("UTI_MES_TO"),
    }
    return (silver.where(codes.is_cancer())
            .select(*[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS]))


def _latest(values: list[str]) -> Column:
    """The values of the latest admission: max by (DT_INTER, N_AIH), NULL lowest.

    Rows equal in both keys but not in the values (which clean data never
    has) are settled by the values themselves, greatest first, so the result
    never depends on row order.
    """
    return F.max_by(F.struct(*values), F.struct("DT_INTER", "N_AIH", *values))


def _cep_from_key() -> Column:
    """The postal code part of the patient key (after 'yyyy-MM-dd|<sex>|')."""
    return F.expr("substring(patient_id, 13 + length(SEXO))")


def dim_patient(fact: DataFrame) -> DataFrame:
    """One row per patient with attributes of the latest admission."""
    return (fact.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.first("NASC").alias("NASC"), F.first("SEXO").alias("SEXO"),
                 _latest(["RACA_COR", "MUNIC_RES", "UF_RES"]).alias("latest"),
                 F.count(F.lit(1)).alias("admissions"),
                 F.max(F.coalesce(F.col("MORTE") == "1", F.lit(False))).alias("died"))
            .select("patient_id", "NASC", "SEXO", _cep_from_key().alias("CEP"),
                    "latest.RACA_COR", "latest.MUNIC_RES",
                    "latest.UF_RES", "admissions", "died"))


def dim_hospital(fact: DataFrame) -> DataFrame:
    """One row per hospital (CNES) with municipality and state of the latest admission."""
    return (fact.where(F.col("CNES").isNotNull())
            .groupBy("CNES")
            .agg(_latest(["MUNIC_MOV", "UF"]).alias("latest"), F.count(F.lit(1)).alias("admissions"))
            .select("CNES", "latest.MUNIC_MOV", "latest.UF", "admissions"))


def dim_date(fact: DataFrame) -> DataFrame:
    """Distinct birth and admission dates with calendar attributes."""
    dates = (fact.select(F.explode(F.array("NASC", "DT_INTER")).alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    return dates.select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                        F.dayofmonth("date").alias("day"),
                        F.date_format("date", "MMMM").alias("month_name"))


LOCATION_KEYS = ("UF_RES", "MUNIC_RES", "MUNIC_MOV")


def dim_location(fact: DataFrame) -> DataFrame:
    """Distinct location triples with a flag for treatment in the home municipality."""
    return (fact.select(*LOCATION_KEYS).distinct()
            .withColumn("home", F.col("MUNIC_RES") == F.col("MUNIC_MOV")))


def _left_lookup(fact: DataFrame, dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Left join on one key; adaptive execution splits the partition in which NULL keys gather."""
    picked = dim.select(F.col(key).alias("_k"), *[F.col(src).alias(dst) for dst, src in columns.items()])
    return fact.join(picked, F.col(key) == F.col("_k"), "left").drop("_k")


def star_enriched_fact(fact: DataFrame, patients: DataFrame, dates: DataFrame,
                       hospitals: DataFrame, locations: DataFrame) -> DataFrame:
    """The fact with attributes of its five dimension links; row count unchanged.

    Every dimension has one row per key, so no join can multiply fact rows.
    """
    base = fact.select("N_AIH", "patient_id", "cancer_type", "NASC", "DT_INTER", "CNES", *LOCATION_KEYS)
    out = _left_lookup(base, patients, "patient_id", {"patient_race": "RACA_COR", "patient_died": "died"})
    out = _left_lookup(out.withColumnRenamed("NASC", "_birth"),
                       dates.withColumnRenamed("date", "_birth"), "_birth", {"birth_year": "year"})
    out = _left_lookup(out.withColumnRenamed("DT_INTER", "_adm"),
                       dates.withColumnRenamed("date", "_adm"), "_adm",
                       {"admission_month": "month_name"}).withColumnRenamed("_adm", "DT_INTER")
    out = _left_lookup(out, hospitals, "CNES", {"hospital_munic": "MUNIC_MOV", "hospital_uf": "UF"})
    loc = locations.select(*[F.col(k).alias(f"_l_{k}") for k in LOCATION_KEYS], "home")
    cond = [F.col(k).eqNullSafe(F.col(f"_l_{k}")) for k in LOCATION_KEYS]
    out = out.join(loc, cond[0] & cond[1] & cond[2], "left")
    return out.select("N_AIH", "patient_id", "cancer_type", "DT_INTER", "CNES", "patient_race",
                      "patient_died", "birth_year", "admission_month", "hospital_munic",
                      "hospital_uf", "home")


def patient_locations(patients: DataFrame, locations: DataFrame) -> DataFrame:
    """Each patient with the hospital municipalities seen for their residence.

    The location dimension is first reduced to one row per residence, so the
    join cannot fan out.
    """
    per_residence = (locations.where(F.col("MUNIC_RES").isNotNull())
                     .groupBy("MUNIC_RES")
                     .agg(F.count_distinct("MUNIC_MOV").alias("hospital_munics"),
                          F.max(F.coalesce(F.col("home"), F.lit(False))).alias("home_seen")))
    joined = _left_lookup(patients.select("patient_id", "MUNIC_RES"), per_residence, "MUNIC_RES",
                          {"hospital_munics": "hospital_munics", "home_seen": "home_seen"})
    return joined.select("patient_id", "MUNIC_RES",
                         F.coalesce("hospital_munics", F.lit(0)).cast("bigint").alias("hospital_munics"),
                         F.coalesce("home_seen", F.lit(False)).alias("home_seen"))
