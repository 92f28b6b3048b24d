"""Dimensional-model and analysis jobs over the landed hospital rows.

Each job takes the session and the folder of raw tables, types the rows
(silver), derives the cancer fact and answers one question.  The DuckDB
statements beside each job state the same result independently; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.operators import insights, model
from hospflow.session import checkpoint_dir
from hospflow.plans.silver import AGE_BAND_SQL, AGE_YEARS_SQL, INT_SQL, silver_from_raw, with_clean


def fact_from_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    return model.cancer_fact(silver_from_raw(spark, sf_dir))


def reusable_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact checkpointed to the shared folder, for jobs that read it several times.

    The raw rows are scanned and typed once instead of once per dimension,
    and the plans that follow start from the stored fact.
    """
    checkpoint_dir(spark)
    return fact_from_raw(spark, sf_dir).checkpoint()


# The cancer fact in DuckDB SQL, as the view ``fact`` after ``clean``.
FACT_SQL = f"""
fact AS (
  SELECT N_AIH,
         CASE WHEN NASC IS NOT NULL AND SEXO IS NOT NULL AND CEP IS NOT NULL
              THEN strftime(NASC, '%Y-%m-%d') || '|' || SEXO || '|' || CEP END AS patient_id,
         NASC, SEXO, RACA_COR, DT_INTER, DT_SAIDA, CNES, UF, UF_RES, MUNIC_RES, MUNIC_MOV,
         substr(DIAG_PRINC, 1, 3) AS cancer_type, DIAG_PRINC, age_years,
         {AGE_BAND_SQL} AS age_band,
         QT_DIARIAS, DIAS_PERM, {INT_SQL.format(c='UTI_MES_TO')} AS icu_days,
         MORTE, ANO_CMPT, MES_CMPT
  FROM (SELECT *, CAST({AGE_YEARS_SQL} AS INTEGER) AS age_years FROM clean)
  WHERE substr(DIAG_PRINC, 1, 3) >= 'C00' AND substr(DIAG_PRINC, 1, 3) <= 'C97'
)"""


def with_fact(body: str) -> str:
    return with_clean(f",{FACT_SQL}\n{body}")


def cancer_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact of cancer admissions with patient key, hospital, dates, age band and measures."""
    return fact_from_raw(spark, sf_dir)


CANCER_FACT_SQL = with_fact("SELECT * FROM fact")

LATEST_ORDER = "ORDER BY DT_INTER DESC NULLS LAST, N_AIH DESC NULLS LAST"
PATIENT_ORDER = (LATEST_ORDER + ", RACA_COR DESC NULLS LAST, MUNIC_RES DESC NULLS LAST, "
                 "UF_RES DESC NULLS LAST")
HOSPITAL_ORDER = LATEST_ORDER + ", MUNIC_MOV DESC NULLS LAST, UF DESC NULLS LAST"


def dim_patient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per patient with the attributes of the latest admission."""
    return model.dim_patient(fact_from_raw(spark, sf_dir))


DIM_PATIENT_SQL = with_fact(f"""
SELECT patient_id, NASC, SEXO, substr(patient_id, 13 + length(SEXO)) AS CEP, RACA_COR, MUNIC_RES, UF_RES,
       admissions, died FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id {PATIENT_ORDER}) AS rn,
         count(*) OVER (PARTITION BY patient_id) AS admissions,
         bool_or(coalesce(MORTE = '1', false)) OVER (PARTITION BY patient_id) AS died
  FROM fact WHERE patient_id IS NOT NULL) WHERE rn = 1""")


def dim_hospital(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per hospital with municipality and state of the latest admission."""
    return model.dim_hospital(fact_from_raw(spark, sf_dir))


DIM_HOSPITAL_SQL = with_fact(f"""
SELECT CNES, MUNIC_MOV, UF, admissions FROM (
  SELECT *, row_number() OVER (PARTITION BY CNES {HOSPITAL_ORDER}) AS rn,
         count(*) OVER (PARTITION BY CNES) AS admissions
  FROM fact WHERE CNES IS NOT NULL) WHERE rn = 1""")


def dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Birth and admission dates of the fact with year, month, day and month name."""
    return model.dim_date(fact_from_raw(spark, sf_dir))


DIM_DATE_SQL = with_fact("""
SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, monthname(d) AS month_name
FROM (SELECT NASC AS d FROM fact UNION SELECT DT_INTER FROM fact) WHERE d IS NOT NULL""")


def dim_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Patient state and municipality, hospital municipality and the at-home flag."""
    return model.dim_location(fact_from_raw(spark, sf_dir))


DIM_LOCATION_SQL = with_fact(
    "SELECT DISTINCT UF_RES, MUNIC_RES, MUNIC_MOV, MUNIC_RES = MUNIC_MOV AS home FROM fact")


def star_enriched_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact joined to its dimensions; one row per fact row."""
    fact = reusable_fact(spark, sf_dir)
    return model.star_enriched_fact(fact, model.dim_patient(fact), model.dim_date(fact),
                                    model.dim_hospital(fact), model.dim_location(fact))


STAR_ENRICHED_FACT_SQL = with_fact(f"""
, p AS (SELECT patient_id, RACA_COR, died FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id {PATIENT_ORDER}) AS rn,
           bool_or(coalesce(MORTE = '1', false)) OVER (PARTITION BY patient_id) AS died
    FROM fact WHERE patient_id IS NOT NULL) WHERE rn = 1),
h AS (SELECT CNES, MUNIC_MOV, UF FROM (
    SELECT *, row_number() OVER (PARTITION BY CNES {HOSPITAL_ORDER}) AS rn
    FROM fact WHERE CNES IS NOT NULL) WHERE rn = 1)
SELECT f.N_AIH, f.patient_id, f.cancer_type, f.DT_INTER, f.CNES, p.RACA_COR AS patient_race,
       p.died AS patient_died, CAST(year(f.NASC) AS INTEGER) AS birth_year,
       monthname(f.DT_INTER) AS admission_month, h.MUNIC_MOV AS hospital_munic, h.UF AS hospital_uf,
       f.MUNIC_RES = f.MUNIC_MOV AS home
FROM fact f LEFT JOIN p ON f.patient_id = p.patient_id LEFT JOIN h ON f.CNES = h.CNES""")


def patient_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each patient linked to the location dimension by municipality of residence."""
    fact = reusable_fact(spark, sf_dir)
    return model.patient_locations(model.dim_patient(fact), model.dim_location(fact))


PATIENT_LOCATIONS_SQL = with_fact(f"""
, p AS (SELECT patient_id, MUNIC_RES FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id {PATIENT_ORDER}) AS rn
    FROM fact WHERE patient_id IS NOT NULL) WHERE rn = 1),
l AS (SELECT DISTINCT UF_RES, MUNIC_RES, MUNIC_MOV, MUNIC_RES = MUNIC_MOV AS home FROM fact),
r AS (SELECT MUNIC_RES, count(DISTINCT MUNIC_MOV) AS n, bool_or(coalesce(home, false)) AS seen
      FROM l WHERE MUNIC_RES IS NOT NULL GROUP BY MUNIC_RES)
SELECT p.patient_id, p.MUNIC_RES, coalesce(r.n, 0) AS hospital_munics, coalesce(r.seen, false) AS home_seen
FROM p LEFT JOIN r ON p.MUNIC_RES = r.MUNIC_RES""")


def _analysis(fn):
    def job(spark: SparkSession, sf_dir: str) -> DataFrame:
        return fn(fact_from_raw(spark, sf_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


mean_stay_by_cancer = _analysis(insights.mean_stay_by_cancer)
patients_by_sex_over_time = _analysis(insights.patients_by_sex_over_time)
age_bands_by_cancer = _analysis(insights.age_bands_by_cancer)
cancer_by_race = _analysis(insights.cancer_by_race)
icu_patients_by_age_band = _analysis(insights.icu_patients_by_age_band)
cancer_share_by_state = _analysis(insights.cancer_share_by_state)
home_treatment_by_state = _analysis(insights.home_treatment_by_state)
cancer_deaths_by_state = _analysis(insights.cancer_deaths_by_state)
cancer_rollup_state_year = _analysis(insights.cancer_rollup_state_year)
top_hospitals_by_state = _analysis(insights.top_hospitals_by_state)
approx_distinct_patients_by_state = _analysis(insights.approx_distinct_patients_by_state)
approx_stay_quantiles_by_cancer = _analysis(insights.approx_stay_quantiles_by_cancer)
readmissions_30d = _analysis(insights.readmissions_30d)


def monthly_admissions_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Admissions and billed days per hospital state and admission month, all diagnoses."""
    return insights.monthly_admissions(silver_from_raw(spark, sf_dir))


MEAN_STAY_BY_CANCER_SQL = with_fact(
    "SELECT cancer_type, count(*) AS admissions, avg(QT_DIARIAS) AS mean_billed_days, "
    "avg(DIAS_PERM) AS mean_stay_days FROM fact GROUP BY cancer_type")
PATIENTS_BY_SEX_OVER_TIME_SQL = with_fact(
    "SELECT cancer_type, SEXO, CAST(year(DT_INTER) AS INTEGER) AS year, "
    "count(DISTINCT patient_id) AS patients FROM fact GROUP BY ALL")
AGE_BANDS_BY_CANCER_SQL = with_fact(
    "SELECT cancer_type, age_band, count(*) AS admissions, count(DISTINCT patient_id) AS patients "
    "FROM fact GROUP BY ALL")
CANCER_BY_RACE_SQL = with_fact(
    "SELECT cancer_type, RACA_COR, count(*) AS admissions FROM fact GROUP BY ALL")
ICU_PATIENTS_BY_AGE_BAND_SQL = with_fact(
    "SELECT cancer_type, age_band, count(DISTINCT patient_id) AS patients FROM fact "
    "WHERE icu_days > 0 GROUP BY ALL")
CANCER_SHARE_BY_STATE_SQL = with_fact(
    "SELECT UF, cancer_type, n AS admissions, 100.0 * n / sum(n) OVER (PARTITION BY UF) AS pct_of_state, "
    "100.0 * n / sum(n) OVER (PARTITION BY cancer_type) AS pct_of_cancer "
    "FROM (SELECT UF, cancer_type, count(*) AS n FROM fact GROUP BY ALL)")
HOME_TREATMENT_BY_STATE_SQL = with_fact(
    "SELECT UF_RES, count(*) AS admissions, "
    "count(*) FILTER (WHERE MUNIC_RES IS NOT NULL AND MUNIC_MOV IS NOT NULL) AS known, "
    "count(*) FILTER (WHERE MUNIC_RES = MUNIC_MOV) AS home, "
    "CAST(count(*) FILTER (WHERE MUNIC_RES = MUNIC_MOV) AS DOUBLE) / "
    "nullif(count(*) FILTER (WHERE MUNIC_RES IS NOT NULL AND MUNIC_MOV IS NOT NULL), 0) AS home_share "
    "FROM fact GROUP BY UF_RES")
MONTHLY_ADMISSIONS_BY_STATE_SQL = with_clean(
    "SELECT UF, CAST(date_trunc('month', DT_INTER) AS DATE) AS month, count(*) AS admissions, "
    "CAST(sum(QT_DIARIAS) AS BIGINT) AS billed_days FROM clean GROUP BY ALL")
CANCER_DEATHS_BY_STATE_SQL = with_fact(
    "SELECT UF, cancer_type, count(*) AS admissions, count(*) FILTER (WHERE MORTE = '1') AS deaths, "
    "CAST(count(*) FILTER (WHERE MORTE = '1') AS DOUBLE) / count(*) AS death_rate FROM fact GROUP BY ALL")
CANCER_ROLLUP_STATE_YEAR_SQL = with_fact("""
SELECT CASE grouping(UF, year, cancer_type) WHEN 0 THEN 'detail' WHEN 1 THEN 'state_year'
            WHEN 3 THEN 'state' ELSE 'all' END AS level,
       UF, year, cancer_type, count(*) AS admissions, CAST(sum(QT_DIARIAS) AS BIGINT) AS billed_days
FROM (SELECT *, CAST(year(DT_INTER) AS INTEGER) AS year FROM fact)
GROUP BY ROLLUP (UF, year, cancer_type)""")
TOP_HOSPITALS_BY_STATE_SQL = with_fact("""
SELECT UF, rank, CNES, admissions FROM (
  SELECT UF, CNES, n AS admissions,
         CAST(row_number() OVER (PARTITION BY UF ORDER BY n DESC, CNES ASC) AS INTEGER) AS rank
  FROM (SELECT UF, CNES, count(*) AS n FROM fact WHERE CNES IS NOT NULL GROUP BY ALL))
WHERE rank <= 5""")
READMISSIONS_30D_SQL = with_fact("""
, d AS (SELECT N_AIH, patient_id, UF, cancer_type, DT_SAIDA FROM (
          SELECT *, row_number() OVER (PARTITION BY N_AIH ORDER BY patient_id, DT_SAIDA, UF, cancer_type) AS rn
          FROM fact WHERE patient_id IS NOT NULL AND DT_SAIDA IS NOT NULL AND N_AIH IS NOT NULL)
        WHERE rn = 1)
SELECT UF, cancer_type, count(*) AS discharges,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM fact a WHERE a.patient_id = d.patient_id AND a.N_AIH <> d.N_AIH
             AND a.DT_INTER > d.DT_SAIDA AND a.DT_INTER <= d.DT_SAIDA + 30)) AS readmitted,
       CAST(readmitted AS DOUBLE) / discharges AS rate
FROM d GROUP BY ALL""")
