"""Gold publishing and the delimited-text export."""

from __future__ import annotations

import pytest
from hospflow.plans import export
from hospflow.plans.silver import silver_from_raw
from hospflow.sinks import tables as sinks
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_export_reads_back(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(export.export_outpatient_csv(spark, path), path, export.EXPORT_OUTPATIENT_CSV_SQL) > 0


def test_export_round_trip_of_awkward_values(spark, scratch_dir):
    # Made-up values chosen to break naive delimited text.
    values = ['plain', 'a,b', 'say "hi"', 'ends with \\', '\\"', 'São Paulo – ção', ' padded ',
              'two\nlines', 'x' * 5000, '', None, '"', '\\\\,"']
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, value string")
    sinks.write_delimited(df, f"{scratch_dir}/out")
    back = {r.id: r.value for r in sinks.read_delimited(spark, f"{scratch_dir}/out", ["id", "value"]).collect()}
    for i, v in enumerate(values):
        if v == "":
            assert back[str(i)] in ("", None)
        else:
            assert back[str(i)] == v, (v, back[str(i)])
