"""Case-level questions over typed admissions (the gold notebook's queries).

A *case* is a diagnosis of one person, the person being approximated by
birth date, sex and postal code.  The flagship question: for each case with a
C76 diagnosis, how many billed days and how many admissions with a known
birth date?
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospflow.functions.codes import case_id

CASE_KEYS = ("NASC", "SEXO", "CEP", "DIAG_PRINC")
FLAGSHIP_DIAGNOSIS = "C76"


def case_ids(silver: DataFrame) -> DataFrame:
    """One ID per admission; NULL when any of its four parts is NULL."""
    return silver.select(case_id().alias("ID"))


def case_totals(silver: DataFrame) -> DataFrame:
    """Per case key (NULL is a group value): billed days and dated admissions.

    ``count(NASC)`` counts only admissions with a birth date, so a group whose
    birth date is NULL reports 0.  Partial aggregation runs before the shuffle.
    """
    return (silver.groupBy(*CASE_KEYS)
            .agg(F.sum("QT_DIARIAS").cast("bigint").alias("billed_days"),
                 F.count("NASC").alias("admissions")))


def case_totals_by_slice(silver: DataFrame, columns: list[str]) -> DataFrame:
    """``case_totals`` for each partition of silver by itself; ``merged_totals`` adds them up."""
    return (silver.groupBy(*columns, *CASE_KEYS)
            .agg(F.sum("QT_DIARIAS").cast("bigint").alias("billed_days"),
                 F.count("NASC").alias("admissions")))


def merged_totals(by_slice: DataFrame) -> DataFrame:
    """Case totals over all partitions; billed days stay NULL if no admission of the case has any."""
    return by_slice.groupBy(*CASE_KEYS).agg(F.sum("billed_days").alias("billed_days"), F.sum("admissions").alias("admissions"))


def with_diagnosis(df: DataFrame, code: str = FLAGSHIP_DIAGNOSIS) -> DataFrame:
    """Rows whose DIAG_PRINC contains ``code`` anywhere, case-sensitively."""
    return df.where(F.col("DIAG_PRINC").contains(code))


def case_totals_for(silver: DataFrame, code: str = FLAGSHIP_DIAGNOSIS) -> DataFrame:
    """The flagship: case totals kept for diagnoses containing ``code``.

    The filter is on a grouping key, so Catalyst moves it below the aggregate
    and into the Parquet scan as a pushed ``StringContains``.
    """
    return with_diagnosis(case_totals(silver), code)


def mean_billed_days(silver: DataFrame, code: str = FLAGSHIP_DIAGNOSIS) -> DataFrame:
    """Mean billed days per full diagnosis code containing ``code``."""
    return (with_diagnosis(silver, code).groupBy("DIAG_PRINC")
            .agg(F.avg("QT_DIARIAS").alias("mean_billed_days")))


def distinct_case_ids(silver: DataFrame, code: str = FLAGSHIP_DIAGNOSIS) -> DataFrame:
    """Distinct non-NULL case IDs among admissions with the diagnosis."""
    return (case_ids(with_diagnosis(silver, code))
            .where(F.col("ID").isNotNull()).distinct())


def find_case(silver: DataFrame, birth: dt.date, sex: str, cep: str, diagnosis: str) -> DataFrame:
    """Admissions of one case; typed literals so codes compare as text."""
    return silver.where((F.col("NASC") == F.lit(birth).cast("date"))
                        & (F.col("SEXO") == F.lit(sex))
                        & (F.col("CEP") == F.lit(cep))
                        & (F.col("DIAG_PRINC") == F.lit(diagnosis)))


def in_state(silver: DataFrame, uf: str) -> DataFrame:
    """Admissions of one hospital state; a partition filter on silver."""
    return silver.where(F.col("UF") == F.lit(uf))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count in one row."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(len(df.columns)))


def partition_profile(df: DataFrame, folder_cols: list[str] | None = None) -> DataFrame:
    """Rows per execution partition, for the non-empty partitions.

    With ``folder_cols``, also the number of distinct values of those columns
    in each partition: the files a partitioned write of that task creates.
    ``chars`` is the text size of the rows.  Measuring it takes whole rows, so
    they are spread over the tasks by the size that a write would see.
    """
    whole_row = F.concat_ws("", *[F.col(c).cast("string") for c in df.columns])
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(F.length(whole_row)).alias("chars")]
    if folder_cols:
        # A struct is never NULL, so rows with a NULL partition value count as their own folder.
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in folder_cols])).alias("folders"))
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(*aggs)
