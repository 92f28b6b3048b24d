"""Loading goes on past unreadable, vanished and empty files, and keeps every row."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from hospflow.functions.codes import age_years
from hospflow.sources import readers
from hospflow.sources.landing import LandingLake, list_landing

FOLDER = "/lake/landing/SIHSUS/"
# Deliberately corrupted content, made up for these tests.
GARBAGE = b"\x00\x01\x02 not a data file \xff\xfe\n1,2\n"


def _put(root: str, name: str, content: bytes) -> str:
    os.makedirs(root + FOLDER, exist_ok=True)
    with open(root + FOLDER + name, "wb") as file:
        file.write(content)
    return FOLDER + name


def _csv(number: int, rows: int = 2, year: str = "2010") -> bytes:
    return ("N_AIH;ANO_CMPT;DIAG_PRINC\n" + "".join(f"{number}{i};{year};C760\n" for i in range(rows))).encode()


@pytest.fixture(params=["{}", "file:{}", "file://{}"])
def lake(request, scratch_dir):
    return LandingLake(request.param.format(scratch_dir))


def test_header_beyond_a_megabyte(spark, scratch_dir):
    wide = ",".join(f"column_{'x' * 1000}_{i}" for i in range(1200))
    _put(scratch_dir, "SIH_SP_2010_1.csv", (wide + "\n").encode())
    from hospflow.sources.readers import csv_dialects
    from hospflow.sources.landing import with_physical
    lake = LandingLake(scratch_dir)
    assert len(csv_dialects(with_physical(list_landing(spark, lake), lake)).first()["columns"]) == 1200


def test_impossible_age_becomes_null(spark):
    rows = spark.createDataFrame([(2147483600, "5"), (7, "5")], "IDADE int, COD_IDADE string")
    assert [r[0] for r in rows.select(age_years()).collect()] == [None, 107]


def test_text_files_in_pieces(spark, scratch_dir, monkeypatch):
    # Made-up rows: long and short lines, carriage returns, blank lines, quoted separators and escapes, no last line end.
    values = [(str(i), f"é{'x' * (i * 7 % 90)}", None if i % 3 else 'a;"b"\\') for i in range(300)]
    lines = [f'{a};{b};{"" if c is None else chr(34) + "a;" + chr(92) + chr(34) + "b" + chr(92) + chr(34) + chr(92) * 2 + chr(34)}' for a, b, c in values]
    text = "K;V;Q\r\n" + "\r\n\n".join(lines)
    files = [_put(scratch_dir, "SIH_SP_2010_1.csv", text.encode("latin-1")),
             _put(scratch_dir, "SIH_SP_2010_1.json", "\n".join(json.dumps({"K": int(a), "V": b, "Q": c}, ensure_ascii=False) for a, b, c in values).encode("latin-1"))]
    given = spark.createDataFrame([(f, scratch_dir + f, f.rsplit(".")[-1]) for f in files], "path string, physical string, extension string")
    for piece, chunk in ((64 << 20, 1 << 20), (101, 13), (5, 64), (700, 700)):
        monkeypatch.setattr(readers, "PIECE_BYTES", piece)
        monkeypatch.setattr(readers, "OPENING_BYTES", piece)
        for path in files:
            found = []
            size = os.path.getsize(scratch_dir + path)
            monkeypatch.setattr(readers, "CHUNK_BYTES", chunk)
            for start in range(0, size, piece):
                found += [line for part in readers._lines(scratch_dir + path, start, min(size, start + piece)) for line in part]
            with open(scratch_dir + path, encoding="latin-1", newline="") as whole:
                assert found == whole.read().split("\n")
    monkeypatch.setattr(readers, "PIECE_BYTES", 3000)
    rows = readers.read_landing(spark, given)
    assert sorted((r.K, r.V, r.Q) for r in rows.where("source_path LIKE '%csv'").fillna("").collect()) == sorted((a, b, c or "") for a, b, c in values)
    assert sorted((r.K, r.V, r.Q) for r in rows.where("source_path LIKE '%json'").fillna("").collect()) == sorted((a, b, c or "") for a, b, c in values)


def test_parquet_values_as_text(spark, scratch_dir):
    frame = spark.sql("""SELECT 12.0D AS d, 1.5e20D AS big, 0.0001D AS tiny, cast(0.1 AS float) AS f, date'2010-02-03' AS day, true AS b,
                         cast(1.50 AS decimal(9,2)) AS m, 7L AS n, array(1, 2) AS a, cast(null AS int) AS nothing, timestamp'2010-02-03 04:05:06' AS t""")
    frame.coalesce(1).write.parquet(scratch_dir + "/made")
    file = glob.glob(scratch_dir + "/made/*.parquet")[0]
    row = readers.read_parquet(spark, spark.createDataFrame([("/p", file)], "path string, physical string")).first()
    plain = frame.selectExpr(*[f"cast({c} AS string) AS {c}" for c in ("d", "big", "tiny", "f", "b", "m", "n", "nothing")]).first().asDict()
    assert row.asDict() == {"source_path": "/p", **plain, "day": "20100203", "t": "20100203", "a": "[1, 2]"}


def test_files_of_a_partition_are_read_together(spark):
    files = spark.range(400).selectExpr("concat('/drop_', id % 7, '/SIH_', element_at(array('AC', 'BA', 'RJ', 'SP'), int(id % 4) + 1), '_2010_', id, '.csv') AS path", "0L AS start")
    dealt = readers._dealt(files, F.lit(readers.PIECE_BYTES)).select(F.spark_partition_id().alias("task"), F.substring_index("path", "/", -1).substr(5, 2).alias("state"))
    tasks = dealt.groupBy("task").agg(F.count_distinct("state").alias("states")).collect()
    assert len(tasks) > 100 and sum(t.states for t in tasks) <= len(tasks) + 3
