"""Loading landing files as their arrival notifications stream in.

Notifications are filtered to the ones that should start a load (created,
non-empty csv files under the landing root) and deduplicated by path in the
query's state, so a redelivered or late notification adds no work.  Each
micro-batch looks up only the notified files and hands them to the same
ledgered bronze load the batch job runs, writing the same bronze tables and
sharing its ledger: a file already in the ledger (loaded by batch, by an
earlier micro-batch, or by a replay of this one after a failure) is never
loaded again, and an unfinished load is completed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospflow.operators import files
from hospflow.plans import bronze
from hospflow.sources.landing import LandingLake, stat_paths
from hospflow.streaming.changelog import run_available

LANDING_ROOT = "/lake/landing/"


def accepted_arrivals(events: DataFrame) -> DataFrame:
    """Each accepted file path once, however often or late its notification comes."""
    return files.arrival_filter(events, root=LANDING_ROOT).select("path").dropDuplicates(["path"])


def load_notified(spark: SparkSession, lake: LandingLake, store: bronze.BronzeStore,
                  read_log: DataFrame | None):
    """``foreachBatch`` function: load the files named in one micro-batch."""
    def load(batch: DataFrame, batch_id: int) -> None:
        listing = stat_paths(lake, batch).cache()
        try:
            # The first call may finish an interrupted load; repeat until nothing is left.
            while not bronze.ingest(spark, lake, store, read_log=read_log, listing=listing).isEmpty():
                pass
        finally:
            listing.unpersist()
    return load


def ingest_arrivals(spark: SparkSession, events: DataFrame, lake: LandingLake, store: bronze.BronzeStore,
                    checkpoint: str, read_log: DataFrame | None = None) -> None:
    """Load the files of all notifications available now, then stop (resumable)."""
    run_available(accepted_arrivals(events), checkpoint, "update", sink=load_notified(spark, lake, store, read_log))


def arrival_report(spark: SparkSession, store: bronze.BronzeStore) -> DataFrame:
    """Per file the ledger settled as readable or not: table, state and rows held in bronze."""
    ledger = bronze.read_ledger(spark, store).where(F.col("status").isin("loaded", "failed"))
    return ledger.select("path", "table_name", F.col("uf").alias("UF"),
                         F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))
