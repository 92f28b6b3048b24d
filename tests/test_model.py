"""The cancer star schema and its analyses, checked against DuckDB statements."""

from __future__ import annotations

import pytest

from hospflow.plans import model as jobs
from tests.oracle import assert_same, duckdb_rows

EXACT = [
    ("cancer_fact", "CANCER_FACT_SQL"),
    ("dim_patient", "DIM_PATIENT_SQL"),
    ("dim_hospital", "DIM_HOSPITAL_SQL"),
    ("dim_date", "DIM_DATE_SQL"),
    ("dim_location", "DIM_LOCATION_SQL"),
    ("star_enriched_fact", "STAR_ENRICHED_FACT_SQL"),
    ("patient_locations", "PATIENT_LOCATIONS_SQL"),
    ("mean_stay_by_cancer", "MEAN_STAY_BY_CANCER_SQL"),
    ("patients_by_sex_over_time", "PATIENTS_BY_SEX_OVER_TIME_SQL"),
    ("age_bands_by_cancer", "AGE_BANDS_BY_CANCER_SQL"),
    ("cancer_by_race", "CANCER_BY_RACE_SQL"),
    ("icu_patients_by_age_band", "ICU_PATIENTS_BY_AGE_BAND_SQL"),
    ("cancer_share_by_state", "CANCER_SHARE_BY_STATE_SQL"),
    ("home_treatment_by_state", "HOME_TREATMENT_BY_STATE_SQL"),
    ("monthly_admissions_by_state", "MONTHLY_ADMISSIONS_BY_STATE_SQL"),
    ("cancer_deaths_by_state", "CANCER_DEATHS_BY_STATE_SQL"),
    ("cancer_rollup_state_year", "CANCER_ROLLUP_STATE_YEAR_SQL"),
    ("top_hospitals_by_state", "TOP_HOSPITALS_BY_STATE_SQL"),
    ("readmissions_30d", "READMISSIONS_30D_SQL"),
]


@pytest.mark.parametrize("name, sql", EXACT)
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_oracle(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, path), path, getattr(jobs, sql)) >= 0


def test_star_join_keeps_row_count(spark, odd_dir):
    fact = jobs.cancer_fact(spark, odd_dir)
    assert jobs.star_enriched_fact(spark, odd_dir).count() == fact.count()


def test_dimension_keys_unique(spark, odd_dir):
    for name, key in [("dim_patient", ["patient_id"]), ("dim_hospital", ["CNES"]),
                      ("dim_date", ["date"])]:
        dim = getattr(jobs, name)(spark, odd_dir)
        assert dim.count() == dim.select(*key).distinct().count()


def test_shares_add_up(spark, odd_dir):
    rows = jobs.cancer_share_by_state(spark, odd_dir).collect()
    by_state = {}
    for r in rows:
        by_state[r.UF] = by_state.get(r.UF, 0) + r.pct_of_state
    assert all(abs(v - 100) < 1e-6 for v in by_state.values())


def _exact_distinct(folder):
    _, rows = duckdb_rows(folder, jobs.with_fact(
        "SELECT UF, count(DISTINCT patient_id) FROM fact GROUP BY UF"))
    return dict(rows)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_distinct_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = _exact_distinct(path)
    est = {r.UF: r.patients_est for r in jobs.approx_distinct_patients_by_state(spark, path).collect()}
    assert est.keys() == exact.keys()
    for uf, n in exact.items():
        bound = 1 if n < 20 else 0.05 * n
        assert abs(est[uf] - n) <= bound, (uf, n, est[uf])


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_quantiles_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, rows = duckdb_rows(path, jobs.with_fact(
        "SELECT cancer_type, list(QT_DIARIAS) FILTER (WHERE QT_DIARIAS IS NOT NULL) FROM fact GROUP BY 1"))
    values = {k: sorted(v or []) for k, v in rows}
    for r in jobs.approx_stay_quantiles_by_cancer(spark, path).collect():
        vals = values[r.cancer_type]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            if n == 0:
                assert v is None
                continue
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n
