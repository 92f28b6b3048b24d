"""Landing bookkeeping, logs and landed-row reports, checked against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from hospflow.operators import files
from hospflow.plans import landing as jobs
from tests.oracle import assert_same

NAMES = ["supported_files", "decode_hospital_names", "decode_outpatient_names", "unseen_files",
         "next_file_batches", "read_log_entries", "merge_read_log", "read_log_has_new",
         "sorted_new_entries", "sih_changes", "pending_changes", "arrival_filter",
         "stamp_state_from_name", "touched_partitions", "partition_paths", "duplicate_admissions",
         "resent_hospital_files", "changed_partition_scan", "outpatient_volume_by_state",
         "outpatient_cancer_procedures"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_oracle(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, path), path, getattr(jobs, f"{name.upper()}_SQL")) >= 0


def test_name_decoding_edge_cases(spark):
    listing = spark.createDataFrame([
        Row(path="/l/SIHSUS/a/SIH_AC_2008.csv", feed="SIHSUS", name="SIH_AC_2008.csv"),
        Row(path="/l/SIHSUS/a/SIH_AC_2008.CSV", feed="SIHSUS", name="SIH_AC_2008.CSV"),
        Row(path="/l/SIHSUS/a/SIHXAC_2008.json", feed="SIHSUS", name="SIHXAC_2008.json"),
        Row(path="/l/SIASUS/a/PAAC0801.parquet", feed="SIASUS", name="PAAC0801.parquet"),
        Row(path="/l/SIASUS/a/ABOCE1403.json", feed="SIASUS", name="ABOCE1403.json"),
        Row(path="/l/SIASUS/a/notes.csv", feed="SIASUS", name="notes.csv"),
        Row(path="/l/SIASUS/a/README", feed="SIASUS", name="README"),
    ])
    hosp = {r.name: (r.valid, r.table_name, r.uf, r.year)
            for r in files.decode_hospital_names(listing).collect()}
    assert hosp == {"SIH_AC_2008.csv": (True, "SIH", "AC", "2008"),
                    "SIHXAC_2008.json": (False, None, None, None)}
    outp = {r.name: (r.valid, r.table_name, r.uf) for r in files.decode_outpatient_names(listing).collect()}
    assert outp == {"PAAC0801.parquet": (True, "PA", "AC"), "ABOCE1403.json": (True, "ABO", "CE"),
                    "notes.csv": (False, None, None)}


def test_global_position_spans_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("CAST(4999 - id AS STRING) AS name",
                                                          "id AS expected")
    from hospflow.operators.ranking import global_position
    from pyspark.sql import functions as F
    ranked = global_position(df, [F.col("name")]).collect()
    order = sorted(r.name for r in ranked)
    assert sorted((r.position, r.name) for r in ranked) == list(enumerate(order, start=1))


def test_resent_files_ignore_row_order_but_not_nulls(spark):
    # Made-up rows: three files with the same multiset in different orders, one with NULL for ''.
    rows = [("/a/f1", "1", "x"), ("/a/f1", "2", ""), ("/a/f2", "2", ""), ("/a/f2", "1", "x"),
            ("/a/f3", "1", "x"), ("/a/f3", "2", None), ("/a/f4", "1", "x")]
    df = spark.createDataFrame(rows, "source_path string, _c0 string, CEP string")
    out = {r.source_path: (r.copy_of, r.files, r.rows) for r in files.resent_files(df).collect()}
    assert out == {"/a/f1": ("/a/f1", 2, 2), "/a/f2": ("/a/f1", 2, 2)}
