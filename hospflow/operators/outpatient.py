"""Outpatient (ambulatory authorisation) records: typing, volumes, and cancer care beside the hospital feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hospflow.functions import names
from hospflow.functions.codes import cancer_type, is_cancer
from hospflow.functions.typing import parse_date, parse_decimal, parse_float, parse_int

AMOUNT_TYPE = "decimal(18,2)"
# Columns given a type in the outpatient silver table, by target type.
DATE_COLUMNS = ("AP_DTINIC", "AP_DTFIM", "AP_DTOCOR", "AP_DTSOLIC", "AP_DTAUT", "AB_DTCIRUR", "AB_DTCIRG2")
INT_COLUMNS = ("AP_NUIDADE",)
FLOAT_COLUMNS = ("AP_VL_AP",)
ROW_INDEX = "Prop_0"


def with_table_and_state(records: DataFrame) -> DataFrame:
    """Add table_name and UF decoded from the file name; drop rows of other names."""
    name = names.last_segment("source_path")
    return (records.withColumn("table_name", names.outpatient_table(name))
            .withColumn("UF", names.outpatient_state(name))
            .where(F.col("table_name").isNotNull()))


def clean_records(records: DataFrame) -> DataFrame:
    """Typed outpatient records with their table and state, every decodable row kept.

    Values that do not fit their type become NULL.  The file path and the row index are dropped.
    """
    typed = {c: parse(c) for columns, parse in ((DATE_COLUMNS, parse_date), (INT_COLUMNS, parse_int),
                                                (FLOAT_COLUMNS, parse_float)) for c in columns}
    kept = [c for c in records.columns if c not in ("source_path", ROW_INDEX)]
    return with_table_and_state(records).withColumns(typed).select("table_name", "UF", *kept)


def _measures():
    card = F.col("AP_CNSPCN")
    return [F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.when(card.isNotNull() & (card != ""), card)).alias("patients"),
            F.sum(parse_decimal("AP_VL_AP")).cast(AMOUNT_TYPE).alias("amount")]


def volume_by_state(records: DataFrame) -> DataFrame:
    """Records, distinct patient cards and amount per outpatient table and state."""
    return with_table_and_state(records).groupBy("table_name", "UF").agg(*_measures())


def cancer_procedures(records: DataFrame) -> DataFrame:
    """Records, patients and amount per state and main procedure for cancer diagnoses."""
    return (with_table_and_state(records).where(is_cancer("AP_CIDPRI"))
            .groupBy("UF", "AP_PRIPAL").agg(*_measures()))


def cancer_care_by_municipality(admissions: DataFrame, records: DataFrame) -> DataFrame:
    """Rows and amounts of both feeds per patient municipality and cancer type.

    The feeds are stacked and aggregated once, so a municipality found in only one of them needs no outer join and a
    large one is summed up before the shuffle.
    """
    def care(rows: DataFrame, municipality: str, diagnosis: str, amount: str, hospital: bool) -> DataFrame:
        return (rows.where(is_cancer(diagnosis))
                .select(F.col(municipality).alias("municipality"), cancer_type(diagnosis).alias("cancer_type"),
                        F.lit(hospital).alias("hospital"), parse_decimal(amount).alias("amount")))

    def total(hospital: bool):
        amount = F.sum(F.when(F.col("hospital") == hospital, F.col("amount")))
        return F.coalesce(amount, F.lit(0)).cast(AMOUNT_TYPE)

    both = care(admissions, "MUNIC_RES", "DIAG_PRINC", "VAL_TOT", True).unionByName(
        care(records, "AP_MUNPCN", "AP_CIDPRI", "AP_VL_AP", False))
    return both.groupBy("municipality", "cancer_type").agg(
        F.count(F.when(F.col("hospital"), 1)).alias("admissions"), total(True).alias("hospital_amount"),
        F.count(F.when(~F.col("hospital"), 1)).alias("outpatient_records"), total(False).alias("outpatient_amount"))
