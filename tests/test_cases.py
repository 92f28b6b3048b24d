"""Typed admissions and case questions, checked against DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from hospflow.operators import cases, clean
from hospflow.plans import cases as case_jobs
from hospflow.plans import silver as silver_jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (silver_jobs.clean_admissions, silver_jobs.CLEAN_ADMISSIONS_SQL),
    (silver_jobs.state_admissions, silver_jobs.STATE_ADMISSIONS_SQL),
    (silver_jobs.table_shape, silver_jobs.TABLE_SHAPE_SQL),
    (silver_jobs.admission_quality_report, silver_jobs.ADMISSION_QUALITY_REPORT_SQL),
    (silver_jobs.age_bands, silver_jobs.AGE_BANDS_SQL),
    (case_jobs.case_ids, case_jobs.CASE_IDS_SQL),
    (case_jobs.case_totals_all, case_jobs.CASE_TOTALS_SQL),
    (case_jobs.case_totals_c76, case_jobs.CASE_TOTALS_C76_SQL),
    (case_jobs.c76_admissions, case_jobs.C76_ADMISSIONS_SQL),
    (case_jobs.mean_billed_days_c76, case_jobs.MEAN_BILLED_DAYS_C76_SQL),
    (case_jobs.distinct_case_ids_c76, case_jobs.DISTINCT_CASE_IDS_C76_SQL),
    (case_jobs.find_case, case_jobs.FIND_CASE_SQL),
])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_oracle(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql) >= 0


def test_flagship_stored_layers(spark, sf_small):
    n = assert_same(case_jobs.gold_case_totals_c76(spark, sf_small), sf_small,
                    case_jobs.CASE_TOTALS_C76_SQL)
    assert n > 0


def test_scalar_typing_edge_cases(spark):
    raw = [Row(source_path="/l/SIHSUS/SIH_CE_2008_1.csv", _c0="1", UF_ZI="x", UF="SP",
               NASC=n, DT_INTER=d, DT_SAIDA=None, IDADE=i, DIAS_PERM=None, QT_DIARIAS=q,
               VAL_SH=v, VAL_SP=None, VAL_TOT=None, US_TOT=None)
           for n, d, i, q, v in [
               ("20080229", "20080231", "12.7", " 7", "499978.59"),
               ("00000000", "2008-01-01", "-12.7", "NA", "12,50"),
               ("200801011", "2008011", ".5", "3000000000", "1e2"),
               ("", " 20080101", "012", "12.0", " 3.5 "),
           ]]
    schema = ", ".join(f"{c} string" for c in raw[0].asDict())
    out = clean.landed_to_silver(spark.createDataFrame(raw, schema)).collect()
    assert [r.NASC for r in out] == [dt.date(2008, 2, 29), None, None, None]
    assert [r.DT_INTER for r in out] == [None] * 4
    assert [r.IDADE for r in out] == [12, -12, None, 12]
    assert [r.QT_DIARIAS for r in out] == [7, None, None, 12]
    assert [r.VAL_SH for r in out] == [pytest.approx(499978.59375), None, None, 3.5]
    assert {r.UF for r in out} == {"CE"}
    assert "_c0" not in out[0].asDict() and "UF_ZI" not in out[0].asDict()


def test_case_id_propagates_null(spark):
    df = spark.createDataFrame(
        [Row(DIAG_PRINC="C761", NASC=dt.date(1970, 1, 2), SEXO="3", CEP="01000000"),
         Row(DIAG_PRINC="C761", NASC=dt.date(1970, 1, 2), SEXO="3", CEP=None)],
        "DIAG_PRINC string, NASC date, SEXO string, CEP string")
    assert [r.ID for r in cases.case_ids(df).collect()] == ["C7611970-01-02301000000", None]


def test_flagship_filter_reaches_scan(spark, sf_small):
    plan = case_jobs.case_totals_c76(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(DIAG_PRINC,C76)" in plan


def test_partition_profile_matches_task_contents(spark):
    rows = [Row(k=k, v=i) for i, k in enumerate(["a"] * 7 + ["b"] * 2 + [None] * 3 + ["c"])]
    df = spark.createDataFrame(rows).repartition(3, "k")
    per_task = df.rdd.glom().map(lambda part: (len(part), len({r.k for r in part}))).collect()
    expected = sorted(t for t in per_task if t[0] > 0)
    got = sorted((r.rows, r.folders) for r in cases.partition_profile(df, ["k"]).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_partition_profile_accounts_for_every_row(spark, request, folder):
    path = request.getfixturevalue(folder)
    profile = silver_jobs.partition_profile(spark, path).collect()
    typed = silver_jobs.silver_from_raw(spark, path)
    assert sum(r.rows for r in profile) == typed.count()
    assert len({r.partition_id for r in profile}) == len(profile)
    assert all(r.rows > 0 and r.folders > 0 for r in profile)
    assert sum(r.folders for r in profile) >= typed.select("UF", "ANO_CMPT").distinct().count()
