"""Person linkage: against a brute-force DuckDB closure and on hand-built graphs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from hospflow.operators import linkage
from hospflow.plans import persons
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_closure(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(persons.patient_linkage(spark, path), path, persons.PATIENT_LINKAGE_SQL) > 0


def test_long_chain_and_odd_rows(spark):
    day = dt.date(1950, 1, 1)
    rows = []
    # Made-up admissions: a chain of 40 that alternates between postal-code and
    # municipality links, so every link is needed to join its ends.
    for i in range(40):
        # admission i shares its postal code with i + 1 when i is even, its municipality when odd
        rows.append(Row(N_AIH=f"{1000 + (i * 37) % 40:04d}", NASC=day, SEXO="1",
                        CEP=f"cep{i // 2}", MUNIC_RES=f"m{(i + 1) // 2}"))
    rows += [
        Row(N_AIH="9000", NASC=day, SEXO="1", CEP=None, MUNIC_RES=None),    # no complete key: alone
        Row(N_AIH="9001", NASC=None, SEXO="1", CEP="cep0", MUNIC_RES="m0"),  # no birth date: alone
        Row(N_AIH="", NASC=day, SEXO="1", CEP="cep0", MUNIC_RES="m0"),       # empty number: ignored
        Row(N_AIH=None, NASC=day, SEXO="1", CEP="cep0", MUNIC_RES="m0"),     # no number: ignored
        Row(N_AIH="9002", NASC=day, SEXO="3", CEP="x", MUNIC_RES="y"),
        Row(N_AIH="9002", NASC=day, SEXO="3", CEP="x", MUNIC_RES="y"),       # repeated row
        Row(N_AIH="9003", NASC=day, SEXO="3", CEP="z", MUNIC_RES="y"),
    ]
    df = spark.createDataFrame(rows, "N_AIH string, NASC date, SEXO string, CEP string, MUNIC_RES string")
    got = {r.N_AIH: (r.person_id, r.admissions) for r in linkage.link_persons(df).collect()}
    chain = {f"{1000 + (i * 37) % 40:04d}" for i in range(40)}
    assert {got[n] for n in chain} == {("1000", 40)}
    assert got["9000"] == ("9000", 1) and got["9001"] == ("9001", 1)
    assert got["9002"] == ("9002", 2) and got["9003"] == ("9002", 2)
    assert "" not in got and None not in got and len(got) == 44


def test_only_differing_admissions_become_links(spark, monkeypatch):
    day, given = dt.date(1950, 1, 1), []
    found = linkage.connected_components
    monkeypatch.setattr(linkage, "connected_components", lambda edges, a, b: given.append(edges.count()) or found(edges, a, b))
    # Made-up admissions: 300 of one patient who moved once within a municipality, and a number that joins two patients.
    rows = [(f"{1000 + i}", day, "1", f"cep{i % 2}", "m") for i in range(300)]
    rows += [("2000", day, "3", "x", "a"), ("2001", day, "3", "y", "b"), ("2002", day, "3", "y", "b"), ("2002", day, "3", "x", "a"),
             ("2002", day, "3", "z", "c"), ("2003", day, "3", "z", None), ("2003", None, "3", "z", "c")]
    df = spark.createDataFrame(rows, "N_AIH string, NASC date, SEXO string, CEP string, MUNIC_RES string")
    got = {r.N_AIH: (r.person_id, r.admissions) for r in linkage.link_persons(df).collect()}
    assert got == {**{f"{1000 + i}": ("1000", 300) for i in range(300)}, **{f"{n}": ("2000", 4) for n in range(2000, 2004)}}
    assert given[0] < 10
