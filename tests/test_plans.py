"""Plan shapes: filters and column pruning reach the scans, refreshes prune partitions."""

from __future__ import annotations

from hospflow.operators import cases, files, model
from hospflow.plans.silver import read_silver, silver_from_raw, write_silver


def _plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_reads_few_columns_and_pushes_the_diagnosis_filter(spark, sf_small, scratch_dir):
    silver = silver_from_raw(spark, sf_small)
    write_silver(silver, f"{scratch_dir}/silver")
    plan = _plan(cases.case_totals_for(read_silver(spark, f"{scratch_dir}/silver", silver.schema)))
    assert "PushedFilters: [IsNotNull(DIAG_PRINC), StringContains(DIAG_PRINC,C76)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.count(":") == 5 and "VAL_TOT" not in read_schema


def test_state_filter_prunes_partitions(spark, sf_small, scratch_dir):
    silver = silver_from_raw(spark, sf_small)
    write_silver(silver, f"{scratch_dir}/silver")
    plan = _plan(cases.in_state(read_silver(spark, f"{scratch_dir}/silver", silver.schema), "CE"))
    assert "PartitionFilters: [isnotnull(UF" in plan and "(UF#" in plan


def test_flagship_has_one_shuffle(spark, sf_small):
    plan = _plan(cases.case_totals_for(silver_from_raw(spark, sf_small)))
    operators = plan.split("\n\n")[0]
    assert operators.count("Exchange") == 1
    assert operators.count("HashAggregate") == 2


def test_star_join_joins_each_dimension_once(spark):
    fact = spark.createDataFrame([], "N_AIH string, patient_id string, cancer_type string, NASC date, DT_INTER date, CNES string, "
                                     "UF_RES string, MUNIC_RES string, MUNIC_MOV string")
    patients = spark.createDataFrame([], "patient_id string, RACA_COR string, died boolean")
    dates = spark.createDataFrame([], "date date, year int, month_name string")
    hospitals = spark.createDataFrame([], "CNES string, MUNIC_MOV string, UF string")
    locations = spark.createDataFrame([], "UF_RES string, MUNIC_RES string, MUNIC_MOV string, home boolean")
    joined = model.star_enriched_fact(fact, patients, dates, hospitals, locations)
    assert joined._jdf.queryExecution().analyzed().toString().count("Join LeftOuter") == 5
