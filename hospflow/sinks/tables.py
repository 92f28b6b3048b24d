"""Writing lake tables.

All tables are Parquet folders partitioned by the columns the readers filter
on (state, processing year), so that downstream scans prune partitions.
Before a partitioned write the rows are rebalanced on the partition columns:
with adaptive execution this groups a partition's rows into few files while
splitting a hot partition (a large state) across several tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from hospflow.sinks import slices

DEFAULT_FORMAT = "parquet"


def rebalanced(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """The rows as a partitioned write lays them out across its tasks."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                       fmt: str = DEFAULT_FORMAT) -> None:
    """Append rows to a partitioned table (new partitions are created)."""
    (rebalanced(df, partition_cols).write.format(fmt).mode("append")
     .partitionBy(*partition_cols).save(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       fmt: str = DEFAULT_FORMAT, rebalance: bool = True) -> None:
    """Overwrite exactly the partitions present in ``df``; others stay as they are.

    Dynamic partition overwrite is set on the writer, so the caller's session
    settings are left untouched.  A replayed write replaces itself.
    """
    ((rebalanced(df, partition_cols) if rebalance else df).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).save(path))


def replace_slices(df: DataFrame, path: str, partition_cols: list[str], named: DataFrame, rebalance: bool = True) -> None:
    """Let the partitions in ``named`` hold exactly ``df``, whose rows all lie in them; those without rows become empty.

    ``named`` has the partition columns and may have ``version``, that of the table which the rows are derived from.
    """
    replace_partitions(df, path, partition_cols, rebalance=rebalance)
    slices.record_slices(df, path, partition_cols, named)


def overwrite(df: DataFrame, path: str, partition_cols: list[str] | None = None,
              fmt: str = DEFAULT_FORMAT, rebalance: bool = True) -> None:
    """Replace a whole table; ``rebalance=False`` when ``df`` is already laid out by ``rebalanced``."""
    cols = list(partition_cols or [])
    ((rebalanced(df, cols) if rebalance else df).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*cols).save(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType,
                     fmt: str = DEFAULT_FORMAT, merge_schema: bool = False) -> DataFrame:
    """Read a partitioned table with a known schema.

    The explicit schema keeps partition values such as the year as text
    (inference would turn them into integers) and keeps column order stable.
    Partitions that were replaced with nothing are left out.
    """
    reader = spark.read.format(fmt).schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return slices.without_emptied(spark, path, reader.load(path).select(*[f.name for f in schema.fields]))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``read_partitioned``, or no rows while the table has never been written."""
    try:
        return read_partitioned(spark, path, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def register_table(df: DataFrame, name: str, path: str, partition_cols: list[str],
                   fmt: str = DEFAULT_FORMAT, rebalance: bool = True) -> None:
    """Save ``df`` as a named external catalog table at ``path``, replacing it."""
    ((rebalanced(df, partition_cols) if rebalance else df).write.format(fmt).mode("overwrite")
     .option("path", path).partitionBy(*partition_cols).saveAsTable(name))


# The declared delimited-text dialect: header row, comma, '"' quotes, '\' escapes,
# spaces kept as they are; values with line breaks are quoted and read back whole.
DELIMITED_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": "\\",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with ``df`` as delimited text files in the declared dialect."""
    df.write.mode("overwrite").options(**DELIMITED_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Read delimited text in the declared dialect with an all-text schema of ``columns``."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).options(**DELIMITED_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
