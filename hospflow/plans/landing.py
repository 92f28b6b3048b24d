"""Jobs over the landing listing, the read and change logs and the landed rows.

These answer the bookkeeping questions of incremental ingestion: which files
are supported, what their names decode to, which are new, in which runs they
will be taken, which partitions they touch and which silver partitions wait
for a refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.functions import names
from hospflow.operators import files, outpatient
from hospflow.sources import tables


def supported_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listed files whose extension is exactly csv, json or parquet."""
    return files.supported_files(tables.landing_files(spark, sf_dir))


# Extension of a name in DuckDB: the text after its last dot, NULL without one.
EXT_SQL = "CASE WHEN contains(name, '.') THEN regexp_extract(name, '[.]([^.]*)$', 1) END"
SUPPORTED_SQL = f"({EXT_SQL}) IN ('csv', 'json', 'parquet')"
STEM_SQL = "regexp_extract(name, '^(.*)[.][^.]*$', 1)"

SUPPORTED_FILES_SQL = (f"SELECT path, feed, name, {EXT_SQL} AS extension FROM landing_files "
                       f"WHERE {SUPPORTED_SQL}")


def decode_hospital_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Table, state and year of each supported hospital file name."""
    return files.decode_hospital_names(tables.landing_files(spark, sf_dir))


DECODE_HOSPITAL_NAMES_SQL = f"""
SELECT path, name, v AS valid, CASE WHEN v THEN substr(name, 1, 3) END AS table_name,
       CASE WHEN v THEN substr(name, 5, 2) END AS uf, CASE WHEN v THEN substr(name, 8, 4) END AS year
FROM (SELECT *, regexp_matches(name, '^[A-Za-z]{{3}}_[A-Za-z]{{2}}_[0-9]{{4}}') AS v FROM landing_files
      WHERE feed = 'SIHSUS' AND {SUPPORTED_SQL})"""


def decode_outpatient_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Table and state of each supported outpatient file name."""
    return files.decode_outpatient_names(tables.landing_files(spark, sf_dir))


DECODE_OUTPATIENT_NAMES_SQL = f"""
SELECT path, name, length(s) IN (8, 9) AS valid,
       CASE length(s) WHEN 9 THEN substr(s, 1, 3) WHEN 8 THEN substr(s, 1, 2) END AS table_name,
       CASE length(s) WHEN 9 THEN substr(s, 4, 2) WHEN 8 THEN substr(s, 3, 2) END AS uf
FROM (SELECT *, {STEM_SQL} AS s FROM landing_files WHERE feed = 'SIASUS' AND {SUPPORTED_SQL})"""


def unseen_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Supported files not yet recorded in the read log."""
    return files.unseen_files(tables.landing_files(spark, sf_dir), tables.read_log(spark, sf_dir))


UNSEEN_SQL = (f"SELECT path, feed, name FROM landing_files WHERE {SUPPORTED_SQL} "
              f"AND name NOT IN (SELECT entry FROM read_log WHERE entry <> '')")
UNSEEN_FILES_SQL = UNSEEN_SQL


def next_file_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The capped run (three files per run) that takes each unseen file."""
    return files.next_file_batches(tables.landing_files(spark, sf_dir), tables.read_log(spark, sf_dir))


NEXT_FILE_BATCHES_SQL = f"""
SELECT path, CAST(p AS INTEGER) AS position, CAST((p - 1) // 3 + 1 AS INTEGER) AS batch FROM (
  SELECT path, row_number() OVER (ORDER BY CASE WHEN feed = 'SIASUS' THEN 0 ELSE 1 END, feed, name, path) AS p
  FROM ({UNSEEN_SQL}))"""


def read_log_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The old read log as a set of names."""
    return files.log_entries(tables.read_log(spark, sf_dir))


READ_LOG_ENTRIES_SQL = "SELECT DISTINCT entry FROM read_log WHERE entry <> ''"


def merge_read_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The read log after a run has attempted every unseen supported file."""
    return files.merge_read_log(tables.landing_files(spark, sf_dir), tables.read_log(spark, sf_dir))


MERGE_READ_LOG_SQL = (f"SELECT entry FROM read_log WHERE entry <> '' UNION "
                      f"SELECT name FROM ({UNSEEN_SQL})")


def read_log_has_new(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether a run would add names to the read log, and how many."""
    return files.has_new(tables.landing_files(spark, sf_dir), tables.read_log(spark, sf_dir))


READ_LOG_HAS_NEW_SQL = (f"SELECT count(DISTINCT name) > 0 AS has_new, count(DISTINCT name) AS new_names "
                        f"FROM ({UNSEEN_SQL})")


def sorted_new_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Names a run adds, deduplicated and ranked in code-point order."""
    return files.sorted_new_entries(tables.landing_files(spark, sf_dir), tables.read_log(spark, sf_dir))


SORTED_NEW_ENTRIES_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position, name "
                          f"FROM (SELECT DISTINCT name FROM ({UNSEEN_SQL}))")


def sih_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hospital partitions waiting in the change log."""
    return files.sih_changes(tables.change_log(spark, sf_dir))


SIH_CHANGES_SQL = """
SELECT DISTINCT CASE WHEN starts_with(s[-2], 'UF=') THEN substr(s[-2], 4) END AS UF,
       CASE WHEN starts_with(s[-1], 'ANO_CMPT=') THEN substr(s[-1], 10) END AS ANO_CMPT
FROM (SELECT string_split(entry, '/') AS s FROM change_log WHERE trim(entry) <> '')
WHERE len(s) >= 3 AND s[-3] = 'SIH'"""


def pending_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The change queue after one hospital refresh."""
    return files.pending_changes(tables.change_log(spark, sf_dir))


PENDING_CHANGES_SQL = """
SELECT DISTINCT entry, regexp_extract(entry, '([^/]*)/UF=[^/]*', 1) AS table_name
FROM (SELECT entry, string_split(entry, '/') AS s FROM change_log WHERE trim(entry) <> '')
WHERE len(s) < 3 OR s[-3] <> 'SIH'"""


def arrival_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notifications that should start a load."""
    return files.arrival_filter(tables.arrival_events(spark, sf_dir))


ARRIVAL_FILTER_SQL = ("SELECT * FROM arrival_events WHERE event_type = 'BlobCreated' "
                      "AND starts_with(path, '/lake/landing/') AND ends_with(path, '.csv') "
                      "AND content_length > 0")


def stamp_state_from_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hospital file: state from the name, rows, rows whose UF disagrees."""
    return files.stamp_state_report(tables.hospital_admissions(spark, sf_dir))


FILE_STATE_SQL = "substr(regexp_extract(source_path, '[^/]*$'), 5, 2)"
STAMP_STATE_FROM_NAME_SQL = f"""
SELECT source_path, {FILE_STATE_SQL} AS UF, count(*) AS rows,
       count(*) FILTER (WHERE UF IS NOT NULL AND UF <> {FILE_STATE_SQL}) AS conflicting
FROM hospital_admissions GROUP BY source_path"""


def touched_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partitions each hospital file writes, from its rows rather than its name."""
    return files.touched_partitions(tables.hospital_admissions(spark, sf_dir))


TOUCHED_PARTITIONS_SQL = f"""
SELECT source_path, {FILE_STATE_SQL} AS UF, ANO_CMPT,
       substr(regexp_extract(source_path, '[^/]*$'), 8, 4) AS name_year, count(*) AS rows
FROM hospital_admissions GROUP BY ALL"""


def partition_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze partition folders of every partition the landed rows fall into."""
    return files.partition_paths(tables.hospital_admissions(spark, sf_dir),
                                 tables.outpatient_records(spark, sf_dir))


PARTITION_PATHS_SQL = """
WITH h AS (SELECT DISTINCT substr(n, 1, 3) AS table_name, substr(n, 5, 2) AS UF, ANO_CMPT
           FROM (SELECT regexp_extract(source_path, '[^/]*$') AS n, ANO_CMPT FROM hospital_admissions)
           WHERE ANO_CMPT IS NOT NULL),
o AS (SELECT DISTINCT CASE length(s) WHEN 9 THEN substr(s, 1, 3) WHEN 8 THEN substr(s, 1, 2) END AS table_name,
             CASE length(s) WHEN 9 THEN substr(s, 4, 2) WHEN 8 THEN substr(s, 3, 2) END AS UF
      FROM (SELECT CASE WHEN contains(n, '.') THEN regexp_extract(n, '^(.*)[.][^.]*$', 1) ELSE n END AS s
            FROM (SELECT regexp_extract(source_path, '[^/]*$') AS n FROM outpatient_records))
      WHERE length(s) IN (8, 9))
SELECT DISTINCT '/lake/bronze/ingested_data/' || table_name || '/UF=' || UF || '/ANO_CMPT=' || ANO_CMPT
       AS partition_path, table_name, UF, ANO_CMPT FROM h
UNION
SELECT '/lake/bronze/ingested_data/' || table_name || '/UF=' || UF, table_name, UF, NULL FROM o"""


def duplicate_admissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Authorisation numbers that occur more than once across landed rows."""
    return files.duplicate_admissions(tables.hospital_admissions(spark, sf_dir))


DUPLICATE_ADMISSIONS_SQL = """
SELECT N_AIH, count(*) AS rows, count(DISTINCT source_path) AS files FROM hospital_admissions
WHERE N_AIH IS NOT NULL AND N_AIH <> '' GROUP BY N_AIH HAVING count(*) >= 2"""


def resent_hospital_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hospital files whose rows exactly repeat another file's rows."""
    return files.resent_files(tables.hospital_admissions(spark, sf_dir))


def _resent_sql() -> str:
    cols = [c for c in ("_c0", "UF_ZI", "ANO_CMPT", "MES_CMPT", "UF", "N_AIH", "CNES", "MUNIC_MOV",
                        "MUNIC_RES", "UF_RES", "NASC", "SEXO", "RACA_COR", "CEP", "COD_IDADE", "IDADE",
                        "DIAG_PRINC", "DT_INTER", "DT_SAIDA", "DIAS_PERM", "QT_DIARIAS", "UTI_MES_TO",
                        "MORTE", "CID_MORTE", "VAL_SH", "VAL_SP", "VAL_TOT", "US_TOT")]
    row = "to_json(struct_pack(" + ", ".join(cols) + "))"
    return f"""
WITH f AS (SELECT source_path, list({row} ORDER BY {row}) AS content, count(*) AS rows
           FROM hospital_admissions GROUP BY source_path),
g AS (SELECT content, min(source_path) AS copy_of, count(*) AS files FROM f GROUP BY content HAVING count(*) >= 2)
SELECT f.source_path, g.copy_of, g.files, f.rows FROM f JOIN g ON f.content = g.content"""


RESENT_HOSPITAL_FILES_SQL = _resent_sql()


def changed_partition_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed hospital rows of the partitions waiting in the change log.

    A semi join on the partition columns: against a partitioned bronze table
    Spark turns it into dynamic partition pruning, so only waiting partitions
    are read.
    """
    landed = tables.hospital_admissions(spark, sf_dir)
    bronze = landed.withColumn("UF", names.file_state("source_path"))
    pending = files.sih_changes(tables.change_log(spark, sf_dir))
    return bronze.join(pending, (bronze.UF == pending.UF) & (bronze.ANO_CMPT == pending.ANO_CMPT), "left_semi")


CHANGED_PARTITION_SCAN_SQL = f"""
WITH p AS ({SIH_CHANGES_SQL})
SELECT source_path, _c0, UF_ZI, ANO_CMPT, MES_CMPT, {FILE_STATE_SQL} AS UF, N_AIH, CNES, MUNIC_MOV,
       MUNIC_RES, UF_RES, NASC, SEXO, RACA_COR, CEP, COD_IDADE, IDADE, DIAG_PRINC, DT_INTER, DT_SAIDA,
       DIAS_PERM, QT_DIARIAS, UTI_MES_TO, MORTE, CID_MORTE, VAL_SH, VAL_SP, VAL_TOT, US_TOT
FROM hospital_admissions h
WHERE EXISTS (SELECT 1 FROM p WHERE p.UF = {FILE_STATE_SQL} AND p.ANO_CMPT = h.ANO_CMPT)"""


def outpatient_volume_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outpatient records, patient cards and amount per table and state."""
    return outpatient.volume_by_state(tables.outpatient_records(spark, sf_dir))


def outpatient_cancer_procedures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Outpatient cancer records, patients and amount per state and procedure."""
    return outpatient.cancer_procedures(tables.outpatient_records(spark, sf_dir))


DECODED_RECORDS_SQL = """
(SELECT *, CASE length(s) WHEN 9 THEN substr(s, 1, 3) WHEN 8 THEN substr(s, 1, 2) END AS table_name,
        CASE length(s) WHEN 9 THEN substr(s, 4, 2) WHEN 8 THEN substr(s, 3, 2) END AS UF
 FROM (SELECT *, CASE WHEN contains(n, '.') THEN regexp_extract(n, '^(.*)[.][^.]*$', 1) ELSE n END AS s
       FROM (SELECT *, regexp_extract(source_path, '[^/]*$') AS n FROM outpatient_records))
 WHERE length(s) IN (8, 9))"""
_OUT_MEASURES = """count(*) AS records,
       count(DISTINCT CASE WHEN AP_CNSPCN <> '' THEN AP_CNSPCN END) AS patients,
       CAST(sum(CASE WHEN regexp_full_match(trim(AP_VL_AP), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                     THEN TRY_CAST(trim(AP_VL_AP) AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS amount"""

OUTPATIENT_VOLUME_BY_STATE_SQL = f"SELECT table_name, UF, {_OUT_MEASURES} FROM {DECODED_RECORDS_SQL} GROUP BY ALL"
OUTPATIENT_CANCER_PROCEDURES_SQL = (
    f"SELECT UF, AP_PRIPAL, {_OUT_MEASURES} FROM {DECODED_RECORDS_SQL} "
    f"WHERE substr(AP_CIDPRI, 1, 3) >= 'C00' AND substr(AP_CIDPRI, 1, 3) <= 'C97' GROUP BY ALL")

