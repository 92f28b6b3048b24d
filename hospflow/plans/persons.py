"""Persons and their continuous hospital stays over the typed admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.operators import episodes, linkage
from hospflow.plans.silver import CLEAN_ADMISSIONS_SQL, silver_from_raw, with_clean
from hospflow.session import checkpoint_dir


def patient_linkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each admission number with its person (smallest linked N_AIH) and the person's admissions."""
    checkpoint_dir(spark)
    return linkage.link_persons(silver_from_raw(spark, sf_dir))


# The same groups by brute force: star edges from every key's members to its
# smallest member, then every node reachable from every node.
PATIENT_LINKAGE_SQL = f"""
WITH RECURSIVE clean AS ({CLEAN_ADMISSIONS_SQL}),
v AS (SELECT DISTINCT N_AIH, NASC, SEXO, CEP, MUNIC_RES FROM clean WHERE N_AIH IS NOT NULL AND N_AIH <> ''),
m AS (SELECT DISTINCT N_AIH, 0 AS r, [CAST(NASC AS VARCHAR), SEXO, CEP] AS k FROM v
      WHERE NASC IS NOT NULL AND SEXO IS NOT NULL AND CEP IS NOT NULL
      UNION
      SELECT DISTINCT N_AIH, 1 AS r, [CAST(NASC AS VARCHAR), SEXO, MUNIC_RES] AS k FROM v
      WHERE NASC IS NOT NULL AND SEXO IS NOT NULL AND MUNIC_RES IS NOT NULL),
hub AS (SELECT r, k, min(N_AIH) AS h FROM m GROUP BY r, k),
e AS (SELECT m.N_AIH AS a, hub.h AS b FROM m JOIN hub USING (r, k)),
g AS (SELECT a, b FROM e UNION SELECT b, a FROM e UNION SELECT DISTINCT N_AIH, N_AIH FROM v),
reach(n, t) AS (SELECT a, b FROM g UNION SELECT reach.n, g.b FROM reach JOIN g ON g.a = reach.t),
person AS (SELECT n AS N_AIH, min(t) AS person_id FROM reach GROUP BY n)
SELECT N_AIH, person_id, count(*) OVER (PARTITION BY person_id) AS admissions FROM person"""


def care_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continuous hospital stays per patient, so that transfers and stays billed in pieces count once."""
    return episodes.care_episodes(silver_from_raw(spark, sf_dir))


# The same stays from a running count of the admissions that open one.
CARE_EPISODES_SQL = with_clean(""", a AS (SELECT *, strftime(NASC, '%Y-%m-%d') || '|' || SEXO || '|' || CEP AS patient_id FROM clean
        WHERE DT_SAIDA >= DT_INTER),
p AS (SELECT *, max(DT_SAIDA) OVER (PARTITION BY patient_id ORDER BY DT_INTER, DT_SAIDA
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
      FROM a WHERE patient_id IS NOT NULL),
e AS (SELECT *, count(*) FILTER (WHERE reached IS NULL OR DT_INTER > reached)
                OVER (PARTITION BY patient_id ORDER BY DT_INTER, DT_SAIDA) AS episode FROM p)
SELECT patient_id, min(DT_INTER) AS start_date, max(DT_SAIDA) AS end_date,
       CAST(max(DT_SAIDA) - min(DT_INTER) AS INTEGER) AS days, count(DISTINCT N_AIH) AS admissions,
       count(DISTINCT CNES) AS hospitals,
       coalesce(bool_or(substr(DIAG_PRINC, 1, 3) BETWEEN 'C00' AND 'C97'), false) AS cancer,
       coalesce(bool_or(MORTE = '1'), false) AS died
FROM e GROUP BY patient_id, episode""")
