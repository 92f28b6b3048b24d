"""Outpatient silver, care by municipality and continuous stays, against DuckDB and on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from hospflow.operators import episodes
from hospflow.plans import outpatient, persons
from tests.oracle import assert_same

JOBS = {
    "outpatient_silver": (outpatient.outpatient_silver, outpatient.OUTPATIENT_SILVER_SQL),
    "cancer_care_by_municipality": (outpatient.cancer_care_by_municipality,
                                    outpatient.CANCER_CARE_BY_MUNICIPALITY_SQL),
    "care_episodes": (persons.care_episodes, persons.CARE_EPISODES_SQL),
}


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_matches_statement(spark, request, job, folder):
    path = request.getfixturevalue(folder)
    run, sql = JOBS[job]
    assert assert_same(run(spark, path), path, sql) > 0


def test_stays_join_by_common_days(spark):
    # Made-up admissions of one person: a transfer on day 5, a short stay inside a long one, and a stay a day later.
    def row(start, end, aih, cnes, diagnosis="A00", died="0", sex="1"):
        day = dt.date(2010, 1, 1)
        return (dt.date(1950, 1, 1), sex, "01000000", day + dt.timedelta(start), day + dt.timedelta(end), aih, cnes,
                diagnosis, died)

    rows = [row(0, 5, "1", "a"), row(5, 30, "2", "b", "C50"), row(7, 8, "3", "a"), row(7, 8, "3", "a"),
            row(20, 31, None, None, None, None), row(32, 32, "4", "a", died="1"), row(40, 39, "5", "a"),
            row(0, 1, "6", "a", sex=None)]
    silver = spark.createDataFrame(rows, "NASC date, SEXO string, CEP string, DT_INTER date, DT_SAIDA date, "
                                         "N_AIH string, CNES string, DIAG_PRINC string, MORTE string")
    got = sorted(tuple(r)[3:] for r in episodes.care_episodes(silver).collect())
    assert got == [(0, 1, 1, False, True), (31, 3, 2, True, False)]
