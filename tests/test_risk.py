"""Death-risk model: learns a planted signal and stays calibrated on the tables."""

from __future__ import annotations

import pytest

from hospflow.operators import risk
from hospflow.plans import risk as risk_jobs


def _made_up_fact(spark, n=4000):
    # Made-up cancer admissions: death is likely with intensive care and old age,
    # rare otherwise; a few rows carry unknown labels, sexes and stays.
    rows = []
    for i in range(n):
        icu = i % 3 == 0
        old = i % 5 < 2
        died = (icu and old and i % 7 != 0) or (not icu and not old and i % 97 == 0)
        morte = "9" if i % 211 == 0 else ("1" if died else "0")
        rows.append((f"{i:013d}", "80+" if old else "30-39", None if i % 50 == 0 else ("1" if i % 2 else "3"),
                     "C50" if i % 4 else "C76", None if i % 40 == 0 else i % 30, 5 if icu else 0, morte))
    return spark.createDataFrame(rows, "N_AIH string, age_band string, SEXO string, cancer_type string, "
                                       "DIAS_PERM int, icu_days int, MORTE string")


def test_learns_planted_signal(spark):
    rows = risk.model_rows(_made_up_fact(spark)).cache()
    report = {r.measure: r.value for r in risk.evaluate(risk.fit(rows), rows).collect()}
    assert report["held_out_rows"] > 500 and report["train_rows"] > 2000
    assert report["train_rows"] + report["held_out_rows"] == rows.count()
    assert report["area_under_roc"] > 0.9
    assert report["log_loss"] < report["baseline_log_loss"]
    assert report["coefficient:icu_used"] > 0


def test_split_is_stable_and_keeps_copies_together(spark):
    fact = _made_up_fact(spark, 500)
    first = risk.model_rows(fact.repartition(7)).where("held_out").count()
    assert 0 < first < 500
    assert first == risk.model_rows(fact.repartition(3)).where("held_out").count()
    assert risk.model_rows(fact.unionByName(fact)).where("held_out").count() == 2 * first


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_report_on_tables(spark, request, folder):
    report = {r.measure: r.value for r in risk_jobs.in_hospital_death_model(spark, request.getfixturevalue(folder))
              .collect()}
    assert 0.0 <= report["area_under_roc"] <= 1.0
    assert report["held_out_rows"] > 0 and report["held_out_deaths"] > 0
    assert report["log_loss"] <= report["baseline_log_loss"] + 0.01
