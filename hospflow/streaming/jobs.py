"""Streaming jobs: the flagship kept current, and file-arrival notifications.

Late data is never dropped, so no stateful operator here sets a watermark:
deduplication keys and running totals stay in the state store (RocksDB, on
executor disk, checkpointed to the shared folder).  Each job runs with an
``availableNow`` trigger: it takes everything present, commits, and stops;
run again, it resumes from its checkpoint and takes only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hospflow.functions import names
from hospflow.operators import cases, clean, files
from hospflow.session import work_dir
from hospflow.sources import tables
from hospflow.sources.streams import table_stream
from hospflow.streaming.changelog import ChangelogSink, latest, run_available

LANDING_ROOT = "/lake/landing/"
CASE_TOTALS_SCHEMA = T.StructType([
    T.StructField("NASC", T.DateType()), T.StructField("SEXO", T.StringType()),
    T.StructField("CEP", T.StringType()), T.StructField("DIAG_PRINC", T.StringType()),
    T.StructField("billed_days", T.LongType()), T.StructField("admissions", T.LongType()),
])
PER_PATH_SCHEMA = T.StructType([
    T.StructField("folder", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("bytes", T.LongType()),
    T.StructField("last_event", T.TimestampType()),
])
LAST_EVENT_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("content_length", T.LongType()), T.StructField("event_time", T.TimestampType()),
])


def case_totals_stream(landed_rows: DataFrame) -> DataFrame:
    """Running C76 case totals over a stream of landed hospital rows."""
    return cases.case_totals_for(clean.landed_to_silver(landed_rows))


def keep_case_totals_current(landed_rows: DataFrame, out_path: str, checkpoint: str) -> None:
    """Process the rows available now into the case-totals changelog at ``out_path``."""
    run_available(case_totals_stream(landed_rows), checkpoint, "update", sink=ChangelogSink(out_path))


def case_totals_c76_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagship over the landed hospital rows read as a stream.

    The query runs, stops, and is started again from its checkpoint (which
    must then take nothing new); the current totals are read from the
    changelog.
    """
    root = work_dir(spark, "case-totals-stream")
    for _ in range(2):
        rows = table_stream(spark, sf_dir, tables.HOSPITAL_ADMISSIONS)
        keep_case_totals_current(rows, f"{root}/changelog", f"{root}/checkpoint")
    return latest(spark, f"{root}/changelog", list(cases.CASE_KEYS), CASE_TOTALS_SCHEMA)


def dedupe_events(events: DataFrame) -> DataFrame:
    """Each notification once: redeliveries (same ``event_id``) are dropped whenever they come."""
    return events.dropDuplicates(["event_id"])


def arrival_event_dedupe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notifications streamed through deduplication into a Parquet sink, read back."""
    root = work_dir(spark, "arrival-dedupe")
    for _ in range(2):
        events = table_stream(spark, sf_dir, tables.ARRIVAL_EVENTS)
        run_available(dedupe_events(events), f"{root}/checkpoint", "append", path=f"{root}/events")
    schema = spark.read.parquet(tables.table_path(sf_dir, tables.ARRIVAL_EVENTS)).schema
    return spark.read.schema(schema).parquet(f"{root}/events")


def landing_folder(path: str = "path", root: str = LANDING_ROOT) -> F.Column:
    """The path segment right after the landing root."""
    rest = F.substr(F.col(path), F.lit(len(root) + 1))
    return F.substring_index(rest, "/", 1)


def arrivals_per_path(events: DataFrame) -> DataFrame:
    """Running per-file figures of accepted notifications: events, largest size, last time."""
    accepted = dedupe_events(files.arrival_filter(events, root=LANDING_ROOT))
    return (accepted.groupBy(landing_folder().alias("folder"), "path")
            .agg(F.count(F.lit(1)).alias("events"), F.max("content_length").alias("bytes"),
                 F.max("event_time").alias("last_event")))


def folder_totals(per_path: DataFrame) -> DataFrame:
    """Per landing folder: distinct events, distinct files, bytes over files, last event time."""
    return per_path.groupBy("folder").agg(
        F.sum("events").cast("long").alias("events"), F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("long").alias("bytes"), F.max("last_event").alias("last_event"))


def arrivals_per_feed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running arrival counts per landing folder over the notification stream."""
    root = work_dir(spark, "arrivals-per-feed")
    for _ in range(2):
        events = table_stream(spark, sf_dir, tables.ARRIVAL_EVENTS)
        run_available(arrivals_per_path(events), f"{root}/checkpoint", "update",
                      sink=ChangelogSink(f"{root}/changelog"))
    return folder_totals(latest(spark, f"{root}/changelog", ["folder", "path"], PER_PATH_SCHEMA))


def last_event_per_path(events: DataFrame) -> DataFrame:
    """Running last notification of every loadable file in the two feed folders.

    The latest time wins, then the greater type (a deletion beats a creation of the same instant), then the greater id,
    so neither the order of delivery nor repeats matter.
    """
    feed_file = landing_folder().isin(names.HOSPITAL_FEED, names.OUTPATIENT_FEED) & F.col("path").startswith(LANDING_ROOT)
    last = F.max(F.struct("event_time", "event_type", "event_id", "content_length")).alias("last")
    return (events.where(feed_file & names.is_supported(names.last_segment("path"))).groupBy("path").agg(last)
            .select("path", "last.event_type", "last.content_length", "last.event_time"))


def present_files(last_events: DataFrame) -> DataFrame:
    """Files whose last notification created them with content."""
    return (last_events.where((F.col("event_type") == files.CREATED) & (F.col("content_length") > 0))
            .select("path", landing_folder().alias("feed"), F.col("content_length").alias("size_bytes"),
                    F.col("event_time").alias("created_at")))


def landing_inventory_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loadable landing files kept current from notifications, so that no run must list the folders."""
    root = work_dir(spark, "landing-inventory")
    for _ in range(2):
        events = table_stream(spark, sf_dir, tables.ARRIVAL_EVENTS)
        run_available(last_event_per_path(events), f"{root}/checkpoint", "update",
                      sink=ChangelogSink(f"{root}/changelog"))
    return present_files(latest(spark, f"{root}/changelog", ["path"], LAST_EVENT_SCHEMA))


# The last notification per path; kept where it created a file with content.
LANDING_INVENTORY_SQL = """
SELECT path, split_part(path, '/', 4) AS feed, content_length AS size_bytes, event_time AS created_at
FROM (SELECT DISTINCT * FROM arrival_events
      WHERE regexp_matches(path, '^/lake/landing/(SIHSUS|SIASUS)/') AND regexp_matches(path, '[.](csv|json|parquet)$')
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_type DESC, event_id DESC) = 1)
WHERE event_type = 'BlobCreated' AND content_length > 0"""

# Each notification once (redeliveries are identical rows).
ARRIVAL_EVENT_DEDUPE_SQL = "SELECT DISTINCT * FROM arrival_events"

# Per landing folder over accepted notifications; bytes sums each file's largest size.
ARRIVALS_PER_FEED_SQL = """
WITH a AS (SELECT *, split_part(substr(path, 15), '/', 1) AS folder FROM arrival_events
           WHERE event_type = 'BlobCreated' AND starts_with(path, '/lake/landing/')
             AND ends_with(path, '.csv') AND content_length > 0),
p AS (SELECT folder, path, max(content_length) AS m FROM a GROUP BY folder, path)
SELECT folder, count(DISTINCT event_id) AS events, count(DISTINCT path) AS files,
       (SELECT sum(m) FROM p WHERE p.folder = a.folder) AS bytes, max(event_time) AS last_event
FROM a GROUP BY folder"""
