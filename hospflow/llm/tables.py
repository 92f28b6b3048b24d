"""Intermediate results as Parquet tables in the shared folder, so that a lost executor costs no earlier step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hospflow.session import work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new folder and read them back; the plan then starts there."""
    path = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def schema_with(frame: DataFrame, more: str) -> StructType:
    """The frame's schema followed by the columns of a DDL string."""
    return StructType([*frame.schema.fields, *StructType.fromDDL(more).fields])
