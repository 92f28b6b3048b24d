"""Case jobs over typed admissions, including the flagship C76 case totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hospflow.operators import cases
from hospflow.plans.silver import read_silver, silver_for_write, silver_from_raw, with_clean, write_silver
from hospflow.session import work_dir
from hospflow.sinks import tables as sinks

# The case identifier: diagnosis, birth date, sex and postal code, NULL if any is NULL.
CASE_ID_SQL = "DIAG_PRINC || strftime(NASC, '%Y-%m-%d') || SEXO || CEP"


def case_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The case identifier of every admission."""
    return cases.case_ids(silver_from_raw(spark, sf_dir))


CASE_IDS_SQL = with_clean(f"SELECT {CASE_ID_SQL} AS ID FROM clean")


def case_totals_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Billed days and dated admissions per birth date, sex, postal code, diagnosis."""
    return cases.case_totals(silver_from_raw(spark, sf_dir))


CASE_TOTALS_SQL = with_clean(
    "SELECT NASC, SEXO, CEP, DIAG_PRINC, CAST(sum(QT_DIARIAS) AS BIGINT) AS billed_days, "
    "count(NASC) AS admissions FROM clean GROUP BY NASC, SEXO, CEP, DIAG_PRINC")

CASE_TOTALS_C76_SQL = with_clean(
    "SELECT NASC, SEXO, CEP, DIAG_PRINC, CAST(sum(QT_DIARIAS) AS BIGINT) AS billed_days, "
    "count(NASC) AS admissions FROM clean WHERE contains(DIAG_PRINC, 'C76') "
    "GROUP BY NASC, SEXO, CEP, DIAG_PRINC")


def case_totals_c76(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship computed straight from the landed rows (no stored layers)."""
    return cases.case_totals_for(silver_from_raw(spark, sf_dir))


def gold_case_totals_c76(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagship: C76 case totals read from stored silver and stored as gold.

    Silver is written partitioned by state and year and read back; only the
    four key columns and the billed days are scanned, the diagnosis filter
    reaches the scan, and one shuffle computes the totals.
    """
    root = work_dir(spark, "gold-case-totals")
    silver = silver_for_write(spark, sf_dir)
    write_silver(silver, f"{root}/silver/SIH", laid_out=True)
    stored = read_silver(spark, f"{root}/silver/SIH", silver.schema)
    totals = cases.case_totals_for(stored)
    sinks.overwrite(totals, f"{root}/gold/case_totals_c76")
    return spark.read.schema(totals.schema).parquet(f"{root}/gold/case_totals_c76")


def c76_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed admissions whose diagnosis contains C76."""
    return cases.with_diagnosis(silver_from_raw(spark, sf_dir))


C76_ADMISSIONS_SQL = with_clean("SELECT * FROM clean WHERE contains(DIAG_PRINC, 'C76')")


def mean_billed_days_c76(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean billed days per full diagnosis code containing C76."""
    return cases.mean_billed_days(silver_from_raw(spark, sf_dir))


MEAN_BILLED_DAYS_C76_SQL = with_clean(
    "SELECT DIAG_PRINC, avg(QT_DIARIAS) AS mean_billed_days FROM clean "
    "WHERE contains(DIAG_PRINC, 'C76') GROUP BY DIAG_PRINC")


def distinct_case_ids_c76(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct case identifiers among C76 admissions."""
    return cases.distinct_case_ids(silver_from_raw(spark, sf_dir))


DISTINCT_CASE_IDS_C76_SQL = with_clean(
    f"SELECT DISTINCT {CASE_ID_SQL} AS ID FROM clean "
    f"WHERE contains(DIAG_PRINC, 'C76') AND {CASE_ID_SQL} IS NOT NULL")

# The case looked up by default: a made-up birth date and codes, not a real person.
DEFAULT_CASE = (dt.date(1970, 1, 2), "3", "01000000", "C761")


def find_case(spark: SparkSession, sf_dir: str, birth: dt.date = DEFAULT_CASE[0],
              sex: str = DEFAULT_CASE[1], cep: str = DEFAULT_CASE[2],
              diagnosis: str = DEFAULT_CASE[3]) -> DataFrame:
    """Admissions of one case by birth date, sex, postal code and diagnosis."""
    return cases.find_case(silver_from_raw(spark, sf_dir), birth, sex, cep, diagnosis)


FIND_CASE_SQL = with_clean(
    "SELECT * FROM clean WHERE NASC = DATE '1970-01-02' AND SEXO = '3' "
    "AND CEP = '01000000' AND DIAG_PRINC = 'C761'")
