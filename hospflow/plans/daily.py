"""The scheduled run from landing folder to report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.plans import bronze, gold, refresh
from hospflow.sources.landing import LandingLake


def run_daily(spark: SparkSession, lake: LandingLake, store: bronze.BronzeStore, silver_path: str, gold_path: str,
              database: str | None = None, listing: DataFrame | None = None) -> DataFrame:
    """Load new files, refresh silver with what they changed and republish gold from that; rows per published table.

    A batch that an earlier run left unfinished is settled first.  Every step takes up where a stopped run left off and
    repeats without effect, so the whole run can simply be started again.  Empty text counts as NULL in gold, since
    delimited files cannot tell the two apart.
    """
    while bronze.ingest(spark, lake, store, listing=listing).head(1):
        pass
    refresh.refresh_from_bronze(spark, store, silver_path)
    return gold.publish_changes(spark, silver_path, gold_path, database, empty_is_null=True)
