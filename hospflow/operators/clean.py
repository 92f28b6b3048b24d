"""Typing hospital admissions (the silver layer) and validating the typing.

Silver keeps every landed row, gives ten columns proper types and passes the
other columns through unchanged.  Values that fail typing become NULL; the
quality report counts them per column and the quarantine lists them with
their origin so that they can be reviewed without blocking the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.functions import names
from hospflow.functions.typing import is_present, parse_date, parse_float, parse_int

# Columns given a type in silver, by target type.
DATE_COLUMNS = ("NASC", "DT_INTER", "DT_SAIDA")
INT_COLUMNS = ("IDADE", "DIAS_PERM", "QT_DIARIAS")
FLOAT_COLUMNS = ("VAL_SH", "VAL_SP", "VAL_TOT", "US_TOT")
TYPED_COLUMNS = DATE_COLUMNS + INT_COLUMNS + FLOAT_COLUMNS
# Row index and managing-authority code are dropped from silver.
DROPPED_COLUMNS = ("_c0", "UF_ZI")
SOURCE_PATH = "source_path"


def typed_expression(column: str, raw: Column | None = None) -> Column:
    """The silver typing of one column."""
    raw = F.col(column) if raw is None else raw
    if column in DATE_COLUMNS:
        return parse_date(raw)
    if column in INT_COLUMNS:
        return parse_int(raw)
    if column in FLOAT_COLUMNS:
        return parse_float(raw)
    raise ValueError(f"{column} is not a typed column")


def stamp_file_state(rows: DataFrame, path_col: str = SOURCE_PATH) -> DataFrame:
    """Set UF from the file name, replacing any UF the file carries."""
    return rows.withColumn("UF", names.file_state(F.col(path_col)))


def clean_admissions(bronze: DataFrame) -> DataFrame:
    """Type dates, integers and amounts in place; keep every row.

    Columns other than the ten typed ones pass through; ``_c0``, ``UF_ZI`` and
    any source path column are dropped when present.
    """
    present = set(bronze.columns)
    typed = {c: typed_expression(c) for c in TYPED_COLUMNS if c in present}
    drop = [c for c in (*DROPPED_COLUMNS, SOURCE_PATH) if c in present]
    return bronze.withColumns(typed).drop(*drop)


def empty_text_to_null(rows: DataFrame) -> DataFrame:
    """NULL in place of empty text in every text column."""
    return rows.withColumns({f.name: F.nullif(F.col(f.name), F.lit("")) for f in rows.schema.fields
                             if f.dataType.typeName() == "string"})


def landed_to_silver(landed: DataFrame) -> DataFrame:
    """Landed hospital rows (with their source path) to typed silver rows."""
    return clean_admissions(stamp_file_state(landed))


def quality_report(landed: DataFrame) -> DataFrame:
    """Per typed column: raw values present, values typed, values failed.

    One pass over the data: all thirty counters are computed by a single
    aggregate, then turned into rows with ``stack``.
    """
    aggs = []
    for c in TYPED_COLUMNS:
        aggs.append(F.count(F.when(is_present(c), 1)).alias(f"{c}__present"))
        aggs.append(F.count(typed_expression(c)).alias(f"{c}__typed"))
    wide = landed.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__present`, `{c}__typed`" for c in TYPED_COLUMNS)
    return (wide.selectExpr(f"stack({len(TYPED_COLUMNS)}, {stack_args}) AS (column_name, present, typed)")
            .withColumn("failed", F.col("present") - F.col("typed"))
            .select("column_name", "present", "typed", "failed"))


def quarantine(landed: DataFrame) -> DataFrame:
    """One row per (row, typed column) whose present raw value fails typing."""
    checks = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                       (is_present(c) & typed_expression(c).isNull()).alias("bad"))
              for c in TYPED_COLUMNS]
    failed = F.filter(F.array(*checks), lambda check: check["bad"])
    return (landed.select(SOURCE_PATH, "_c0", F.explode(failed).alias("v"))
            .select(SOURCE_PATH, "_c0", "v.column_name", "v.raw_value"))
