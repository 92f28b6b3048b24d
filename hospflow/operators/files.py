"""Landing-file bookkeeping: which files exist, which are new, where they go.

The listing of the landing folders, the read log (names already loaded) and
the change log (bronze partitions awaiting a silver refresh) are all
DataFrames; every step is a filter, an anti/semi join or an aggregate, so the
work is spread over the cluster however many files the lake holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.functions import names
from hospflow.operators.ranking import global_position

BRONZE_ROOT = "/lake/bronze/ingested_data"
HOSPITAL_TABLE = "SIH"
FEED_ORDER = (names.OUTPATIENT_FEED, names.HOSPITAL_FEED)
# Type of the notification that a file was written.
CREATED = "BlobCreated"


def supported_files(listing: DataFrame) -> DataFrame:
    """Files whose extension is exactly csv, json or parquet."""
    return (listing.where(names.is_supported("name"))
            .select("path", "feed", "name", names.extension("name").alias("extension")))


def decode_hospital_names(listing: DataFrame) -> DataFrame:
    """Table, state and year from supported hospital file names; NULL when invalid."""
    files = supported_files(listing).where(F.col("feed") == names.HOSPITAL_FEED)
    valid = names.hospital_name_valid("name")
    return files.select("path", "name", valid.alias("valid"),
                        F.when(valid, names.hospital_table("name")).alias("table_name"),
                        F.when(valid, names.hospital_state("name")).alias("uf"),
                        F.when(valid, names.hospital_year("name")).alias("year"))


def decode_outpatient_names(listing: DataFrame) -> DataFrame:
    """Table and state from supported outpatient file names (8- or 9-character stems)."""
    files = supported_files(listing).where(F.col("feed") == names.OUTPATIENT_FEED)
    return files.select("path", "name", names.outpatient_name_valid("name").alias("valid"),
                        names.outpatient_table("name").alias("table_name"),
                        names.outpatient_state("name").alias("uf"))


def log_entries(log: DataFrame, drop_blank: bool = False) -> DataFrame:
    """Distinct non-empty log entries (optionally also dropping all-space ones)."""
    keep = F.col("entry") != ""
    if drop_blank:
        keep = F.trim(F.col("entry")) != ""
    return log.where(keep).select("entry").distinct()


def unseen_files(listing: DataFrame, read_log: DataFrame) -> DataFrame:
    """Supported files whose bare name is no read-log entry (in any feed or folder)."""
    seen = log_entries(read_log).select(F.col("entry").alias("name"))
    return supported_files(listing).join(seen, "name", "left_anti").select("path", "feed", "name")


def new_names(listing: DataFrame, read_log: DataFrame) -> DataFrame:
    """Distinct names a run would add to the read log."""
    return unseen_files(listing, read_log).select("name").distinct()


def merge_read_log(listing: DataFrame, read_log: DataFrame) -> DataFrame:
    """The read log after a run: old entries and attempted names, without repeats."""
    attempted = new_names(listing, read_log).select(F.col("name").alias("entry"))
    return log_entries(read_log).unionByName(attempted).distinct()


def has_new(listing: DataFrame, read_log: DataFrame) -> DataFrame:
    """One row: whether a run adds anything to the read log, and how many names."""
    return (new_names(listing, read_log).agg(F.count(F.lit(1)).alias("new_names"))
            .select((F.col("new_names") > 0).alias("has_new"), "new_names"))


def sorted_new_entries(listing: DataFrame, read_log: DataFrame) -> DataFrame:
    """Names a run adds, deduplicated, with their rank in code-point order."""
    ranked = global_position(new_names(listing, read_log), [F.col("name")])
    return ranked.select("position", "name")


def next_file_batches(listing: DataFrame, read_log: DataFrame, cap: int = 3) -> DataFrame:
    """The run (batch) that takes each unseen file when every run takes ``cap`` files.

    Files are taken outpatient feed first, then by name, then by path.
    """
    feed_rank = F.when(F.col("feed") == FEED_ORDER[0], 0).otherwise(1)
    ranked = global_position(unseen_files(listing, read_log),
                             [feed_rank, F.col("feed"), F.col("name"), F.col("path")])
    return ranked.select("path", "position",
                         (F.floor((F.col("position") - 1) / cap) + 1).cast("int").alias("batch"))


def _segment_from_end(entry: Column, n: int) -> Column:
    return F.try_element_at(F.split(entry, "/"), F.lit(-n))


def _after(segment: Column, prefix: str) -> Column:
    return F.when(segment.startswith(prefix), F.substr(segment, F.lit(len(prefix) + 1)))


def sih_changes(change_log: DataFrame, table: str = HOSPITAL_TABLE) -> DataFrame:
    """Distinct (UF, ANO_CMPT) partitions of ``table`` waiting in the change log."""
    entry = F.col("entry")
    return (log_entries(change_log, drop_blank=True)
            .where(_segment_from_end(entry, 3) == table)
            .select(_after(_segment_from_end(entry, 2), "UF=").alias("UF"),
                    _after(_segment_from_end(entry, 1), "ANO_CMPT=").alias("ANO_CMPT"))
            .distinct())


def pending_changes(change_log: DataFrame, refreshed_table: str = HOSPITAL_TABLE) -> DataFrame:
    """The change queue after a refresh of ``refreshed_table``: what still waits."""
    entry = F.col("entry")
    return (log_entries(change_log, drop_blank=True)
            .where(F.coalesce(_segment_from_end(entry, 3) != refreshed_table, F.lit(True)))
            .select("entry", F.regexp_extract(entry, r"([^/]*)/UF=[^/]*", 1).alias("table_name")))


def arrival_filter(events: DataFrame, root: str = "/lake/landing/", suffix: str = ".csv") -> DataFrame:
    """Notifications that should start a load: created, non-empty csv files under the root."""
    return events.where((F.col("event_type") == CREATED)
                        & F.col("path").startswith(root)
                        & F.col("path").endswith(suffix)
                        & (F.col("content_length") > 0))


def stamp_state_report(landed: DataFrame) -> DataFrame:
    """Per file: the state from its name, its rows and rows whose own UF disagrees."""
    state = names.file_state("source_path")
    return (landed.groupBy("source_path")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("UF").isNotNull() & (F.col("UF") != state), 1)).alias("conflicting"))
            .select("source_path", names.file_state("source_path").alias("UF"), "rows", "conflicting"))


def touched_partitions(landed: DataFrame) -> DataFrame:
    """The (state, year) partitions each hospital file writes, from its rows."""
    name = names.last_segment("source_path")
    return (landed.groupBy("source_path", names.hospital_state(name).alias("UF"), "ANO_CMPT")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("source_path", "UF", "ANO_CMPT", names.hospital_year(names.last_segment("source_path"))
                    .alias("name_year"), "rows"))


def partition_paths(hospital: DataFrame, outpatient: DataFrame, root: str = BRONZE_ROOT) -> DataFrame:
    """Distinct bronze partition folders the landed rows fall into."""
    h_name = names.last_segment("source_path")
    hosp = (hospital.where(F.col("ANO_CMPT").isNotNull())
            .select(names.hospital_table(h_name).alias("table_name"),
                    names.hospital_state(h_name).alias("UF"), "ANO_CMPT").distinct())
    o_name = names.last_segment("source_path")
    outp = (outpatient.select(names.outpatient_table(o_name).alias("table_name"),
                              names.outpatient_state(o_name).alias("UF"))
            .where(F.col("table_name").isNotNull()).distinct()
            .withColumn("ANO_CMPT", F.lit(None).cast("string")))
    both = hosp.unionByName(outp)
    path = F.when(F.col("ANO_CMPT").isNull(),
                  names.partition_path(root, F.col("table_name"), F.col("UF")))
    path = path.otherwise(names.partition_path(root, F.col("table_name"), F.col("UF"), F.col("ANO_CMPT")))
    return both.select(path.alias("partition_path"), "table_name", "UF", "ANO_CMPT").distinct()


def duplicate_admissions(landed: DataFrame) -> DataFrame:
    """Authorisation numbers found in two or more landed rows, with their file count."""
    return (landed.where(F.col("N_AIH").isNotNull() & (F.col("N_AIH") != ""))
            .groupBy("N_AIH")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_path").alias("files"))
            .where(F.col("rows") >= 2))


def resent_files(landed: DataFrame, path_col: str = "source_path") -> DataFrame:
    """Files whose rows repeat another file's rows exactly (as multisets).

    Each row is rendered canonically (JSON keeps NULL apart from the empty
    string) and hashed twice with independent seeds; a file's fingerprint is
    its row count and the two sums of row hashes, which do not depend on row
    order and count repeated rows.  Files with equal fingerprints form a
    group.  Only one small row per file is shuffled, so a huge file costs no
    more than its scan.
    """
    cols = [c for c in landed.columns if c != path_col]
    text = F.to_json(F.struct(*cols))
    h1 = F.xxhash64(text).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("salt-2"), text).cast("decimal(38,0)")
    prints = (landed.groupBy(path_col)
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")))
    groups = (prints.groupBy("rows", "_h1", "_h2")
              .agg(F.min(path_col).alias("copy_of"), F.count(F.lit(1)).alias("files"))
              .where(F.col("files") >= 2))
    return (prints.join(groups, ["rows", "_h1", "_h2"])
            .select(path_col, "copy_of", "files", "rows"))
