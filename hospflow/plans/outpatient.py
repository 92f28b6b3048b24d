"""Outpatient silver, and hospital and outpatient cancer care side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.operators import outpatient
from hospflow.plans.landing import DECODED_RECORDS_SQL
from hospflow.plans.silver import DATE_SQL, FLOAT_SQL, INT_SQL
from hospflow.session import work_dir
from hospflow.sinks import tables as sinks
from hospflow.sources import tables


def outpatient_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type every outpatient record, store the table partitioned by state and read it back."""
    typed = outpatient.clean_records(tables.outpatient_records(spark, sf_dir))
    path = work_dir(spark, "silver") + "/SIA"
    sinks.overwrite(typed, path, ["UF"])
    return sinks.read_partitioned(spark, path, typed.schema)


def _typed_record_sql() -> str:
    rules = {**{c: DATE_SQL for c in outpatient.DATE_COLUMNS}, **{c: INT_SQL for c in outpatient.INT_COLUMNS},
             **{c: FLOAT_SQL for c in outpatient.FLOAT_COLUMNS}}
    columns = [f"{rules[c].format(c=c)} AS {c}" if c in rules else c
               for c in tables.OUTPATIENT_COLUMNS if c != outpatient.ROW_INDEX]
    return f"SELECT table_name, UF, {', '.join(columns)} FROM {DECODED_RECORDS_SQL}"


OUTPATIENT_SILVER_SQL = _typed_record_sql()


def cancer_care_by_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Volume and cost of cancer care per patient municipality and cancer type, in hospital and outside."""
    return outpatient.cancer_care_by_municipality(tables.hospital_admissions(spark, sf_dir),
                                                  tables.outpatient_records(spark, sf_dir))


_AMOUNT_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
               "THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END")
CANCER_CARE_BY_MUNICIPALITY_SQL = f"""
WITH h AS (SELECT MUNIC_RES AS municipality, substr(DIAG_PRINC, 1, 3) AS cancer_type, count(*) AS n,
                  sum({_AMOUNT_SQL.format(c='VAL_TOT')}) AS amount
           FROM hospital_admissions WHERE substr(DIAG_PRINC, 1, 3) BETWEEN 'C00' AND 'C97' GROUP BY 1, 2),
o AS (SELECT AP_MUNPCN AS municipality, substr(AP_CIDPRI, 1, 3) AS cancer_type, count(*) AS n,
             sum({_AMOUNT_SQL.format(c='AP_VL_AP')}) AS amount
      FROM outpatient_records WHERE substr(AP_CIDPRI, 1, 3) BETWEEN 'C00' AND 'C97' GROUP BY 1, 2)
SELECT coalesce(h.municipality, o.municipality) AS municipality, coalesce(h.cancer_type, o.cancer_type) AS cancer_type,
       coalesce(h.n, 0) AS admissions, CAST(coalesce(h.amount, 0) AS DECIMAL(18,2)) AS hospital_amount,
       coalesce(o.n, 0) AS outpatient_records, CAST(coalesce(o.amount, 0) AS DECIMAL(18,2)) AS outpatient_amount
FROM h FULL JOIN o ON h.municipality IS NOT DISTINCT FROM o.municipality AND h.cancer_type = o.cancer_type"""
