"""Silver jobs: typed hospital admissions and their validation.

Every job here takes the Spark session and the folder that holds the raw
tables.  Silver keeps every landed row; the state always comes from the file
name.  Jobs that store silver write it partitioned by state and processing
year so that a refresh touches only the partitions that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.functions.codes import age_band, age_years
from hospflow.operators import cases, clean
from hospflow.session import run_database, work_dir
from hospflow.sinks import tables as sinks
from hospflow.sources import tables

SILVER_PARTITIONS = ["UF", "ANO_CMPT"]

# The silver typing of one raw column, in DuckDB SQL: dates need exactly eight
# digits of a real day, integers a plain number (integer part kept), amounts a
# plain decimal number with '.'.
DATE_SQL = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"
INT_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+([.][0-9]+)?') "
           "THEN TRY_CAST(regexp_extract(trim({c}), '^[+-]?[0-9]+') AS INTEGER) END")
FLOAT_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
             "THEN TRY_CAST(trim({c}) AS FLOAT) END")
FILE_STATE_SQL = "substr(regexp_extract(source_path, '[^/]*$'), 5, 2)"


def typed_sql(column: str) -> str:
    if column in clean.DATE_COLUMNS:
        return DATE_SQL.format(c=column)
    if column in clean.INT_COLUMNS:
        return INT_SQL.format(c=column)
    return FLOAT_SQL.format(c=column)


SILVER_COLUMNS = ("ANO_CMPT", "MES_CMPT", "UF", "N_AIH", "CNES", "MUNIC_MOV", "MUNIC_RES", "UF_RES",
                  "NASC", "SEXO", "RACA_COR", "CEP", "COD_IDADE", "IDADE", "DIAG_PRINC", "DT_INTER",
                  "DT_SAIDA", "DIAS_PERM", "QT_DIARIAS", "UTI_MES_TO", "MORTE", "CID_MORTE",
                  "VAL_SH", "VAL_SP", "VAL_TOT", "US_TOT")


def _clean_select(source: str) -> str:
    cols = []
    for c in SILVER_COLUMNS:
        if c == "UF":
            cols.append(f"{FILE_STATE_SQL} AS UF")
        elif c in clean.TYPED_COLUMNS:
            cols.append(f"{typed_sql(c)} AS {c}")
        else:
            cols.append(c)
    return "SELECT " + ",\n       ".join(cols) + f"\nFROM {source}"


# Typed admissions over the raw hospital rows: what clean_admissions returns.
CLEAN_ADMISSIONS_SQL = _clean_select("hospital_admissions")


def with_clean(body: str) -> str:
    """Prefix a statement with the typed admissions as the view ``clean``."""
    return f"WITH clean AS ({CLEAN_ADMISSIONS_SQL})\n{body}"


def silver_from_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed admissions computed from the raw hospital rows."""
    return clean.landed_to_silver(tables.hospital_admissions(spark, sf_dir))


def clean_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed admissions: three dates, three integers, four amounts, every row kept."""
    return silver_from_raw(spark, sf_dir)


def silver_for_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed admissions laid out across tasks as the silver write stores them.

    The rows are rebalanced on state and year first and typed after that
    shuffle, so the typing runs in the balanced write tasks whatever the sizes
    of the landed files; the write itself adds no second shuffle.
    """
    stamped = clean.stamp_file_state(tables.hospital_admissions(spark, sf_dir))
    return clean.clean_admissions(sinks.rebalanced(stamped, SILVER_PARTITIONS))


def write_silver(silver: DataFrame, path: str, laid_out: bool = False) -> None:
    """Replace the whole silver table, partitioned by state and year.

    ``laid_out`` says ``silver`` comes from ``silver_for_write`` and is
    already rebalanced on the partition columns.
    """
    sinks.overwrite(silver, path, SILVER_PARTITIONS, rebalance=not laid_out)


def read_silver(spark: SparkSession, path: str, schema) -> DataFrame:
    return sinks.read_partitioned(spark, path, schema)


def silver_full_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver whole from every landed hospital row, then read it back."""
    silver = silver_for_write(spark, sf_dir)
    path = work_dir(spark, "silver") + "/SIH"
    write_silver(silver, path, laid_out=True)
    return read_silver(spark, path, silver.schema)


def state_admissions(spark: SparkSession, sf_dir: str, uf: str = "CE") -> DataFrame:
    """Typed admissions of one hospital state (state from the file name)."""
    return cases.in_state(silver_from_raw(spark, sf_dir), uf)


STATE_ADMISSIONS_SQL = with_clean("SELECT * FROM clean WHERE UF = 'CE'")


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and columns of the typed admissions."""
    return cases.table_shape(silver_from_raw(spark, sf_dir))


TABLE_SHAPE_SQL = with_clean("SELECT count(*) AS rows, 26 AS columns FROM clean")


def partition_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a silver write spreads typed admissions over its tasks.

    Per write task: the rows it receives after the writer's rebalance on state
    and year, and the state-year folders it writes a file into.  A hot state
    shows up as several tasks sharing its folder rather than one large task.
    """
    return cases.partition_profile(silver_for_write(spark, sf_dir), SILVER_PARTITIONS)


def admission_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per typed column: raw values present, typed and failed."""
    return clean.quality_report(tables.hospital_admissions(spark, sf_dir))


def _quality_sql() -> str:
    present = ", ".join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '') AS {c}"
                        for c in clean.TYPED_COLUMNS)
    typed = ", ".join(f"count({c}) AS {c}" for c in clean.TYPED_COLUMNS)
    rows = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, r.{c} AS present, t.{c} AS typed, r.{c} - t.{c} AS failed FROM r, t"
        for c in clean.TYPED_COLUMNS)
    return with_clean(f", r AS (SELECT {present} FROM hospital_admissions),\n"
                      f"t AS (SELECT {typed} FROM clean)\n{rows}").replace(")\n, r AS", "),\nr AS")


ADMISSION_QUALITY_REPORT_SQL = _quality_sql()


QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT source_path, _c0, '{c}' AS column_name, {c} AS raw_value FROM hospital_admissions "
    f"WHERE {c} IS NOT NULL AND trim({c}) <> '' AND ({typed_sql(c)}) IS NULL"
    for c in clean.TYPED_COLUMNS)


def quarantine_bad_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every present raw value that fails typing, with its file and row index.

    The quarantine is written beside silver; silver itself keeps the rows
    with NULL in the failed columns.
    """
    landed = tables.hospital_admissions(spark, sf_dir)
    bad = clean.quarantine(landed)
    path = work_dir(spark, "silver") + "/quarantine"
    sinks.overwrite(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


def age_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct (age unit, age) pairs with age in years and a ten-year band."""
    silver = silver_from_raw(spark, sf_dir)
    pairs = silver.select("COD_IDADE", "IDADE").distinct()
    years = age_years()
    return pairs.select("COD_IDADE", "IDADE", years.alias("age_years"),
                        age_band(years).alias("age_band"))


AGE_YEARS_SQL = ("CASE WHEN IDADE IS NULL THEN NULL WHEN COD_IDADE = '4' THEN IDADE "
                 "WHEN COD_IDADE = '5' THEN IDADE + 100 WHEN COD_IDADE IN ('2', '3') THEN 0 END")
AGE_BAND_SQL = ("CASE WHEN age_years IS NULL OR age_years < 0 THEN 'unknown' "
                "WHEN age_years >= 80 THEN '80+' "
                "ELSE CAST(age_years // 10 * 10 AS VARCHAR) || '-' || CAST(age_years // 10 * 10 + 9 AS VARCHAR) END")

AGE_BANDS_SQL = with_clean(
    f"SELECT COD_IDADE, IDADE, age_years, {AGE_BAND_SQL} AS age_band FROM ("
    f"SELECT DISTINCT COD_IDADE, IDADE, CAST({AGE_YEARS_SQL} AS INTEGER) AS age_years FROM clean)")


def register_silver_table(spark: SparkSession, sf_dir: str,
                          table_name: str = "silver_admissions") -> DataFrame:
    """Save typed admissions as a named external table partitioned by state and year."""
    silver = silver_for_write(spark, sf_dir)
    root = work_dir(spark, "silver")
    table_name = f"{run_database(spark, root)}.{table_name}"
    sinks.register_table(silver, table_name, f"{root}/SIH_registered", SILVER_PARTITIONS, rebalance=False)
    return spark.table(table_name).select(*silver.columns)
