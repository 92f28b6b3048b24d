"""Exporting outpatient records as delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.session import work_dir
from hospflow.sinks import tables as sinks
from hospflow.sources import tables


def export_outpatient_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every outpatient record as delimited text, then read the export back."""
    records = tables.outpatient_records(spark, sf_dir)
    columns = ["source_path", *[c for c in records.columns if c != "source_path"]]
    path = work_dir(spark, "export") + "/outpatient_csv"
    sinks.write_delimited(records.select(*columns), path)
    return sinks.read_delimited(spark, path, columns)


# The export read back equals the records, an empty string possibly as NULL.
EXPORT_OUTPATIENT_CSV_SQL = "SELECT * FROM outpatient_records"
