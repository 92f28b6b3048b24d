"""Merging the small files that many ingestion runs leave in the bronze partitions.

A merge writes the rows of a partition's settled batches into new files beside them and then records the merge.  Readers
follow the record: before it they see only the old files, after it only the new ones, so a merge that stops halfway
loses and doubles nothing and the next one starts afresh.  File ledger and partition changes stay as they are: no file is
loaded again and no partition waits for a refresh.  Replaced files stay in storage for its retention rules to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospflow.functions import names
from hospflow.plans import bronze
from hospflow.sinks import tables as sinks

# Partitions below this size end up in one file, larger ones in files of about this size.
FILE_BYTES = 128 * 1024 * 1024


def partition_files(spark: SparkSession, store: bronze.BronzeStore, feed: str, table: str) -> DataFrame:
    """Rows, current data files, their bytes and the newest batch of each partition of a bronze table."""
    year = F.col("ANO_CMPT") if feed == names.HOSPITAL_FEED else F.lit(None).cast("string")
    return (bronze.read_bronze(spark, store, table)
            .groupBy(F.lit(table).alias("table_name"), "UF", year.alias("ANO_CMPT"),
                     bronze.partition_key(feed).alias("partition"), bronze.BATCH_COL,
                     F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("table_name", "UF", "ANO_CMPT", "partition")
            .agg(F.sum("rows").alias("rows"), F.count("file").alias("files"), F.sum("size").alias("bytes"),
                 F.max(bronze.BATCH_COL).alias("newest")))


def merge_table(spark: SparkSession, store: bronze.BronzeStore, feed: str, table: str, settled: int,
                file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of every partition that has new batches and more files than its size needs."""
    wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes)).cast("long")
    chosen = {p.partition: p.wanted for p in
              partition_files(spark, store, feed, table).withColumn("wanted", wanted)
              .where((F.col("newest") > 0) & (F.col("files") > F.col("wanted"))).collect()}
    if not chosen:
        return
    rows = bronze.read_bronze(spark, store, table)
    pieces = bronze.in_partitions(feed, chosen)
    rows = rows.where(pieces.isNotNull() & (F.col(bronze.BATCH_COL) <= settled))
    columns = bronze.PARTITIONS[feed]
    # The piece depends on the row alone, so a task that is run again writes the same rows.
    laid_out = rows.repartition(*columns, F.pmod(F.xxhash64(*rows.columns), pieces))
    sinks.replace_partitions(laid_out.withColumn(bronze.BATCH_COL, F.lit(-settled).cast("long")), store.table(table),
                             [*columns, bronze.BATCH_COL], rebalance=False)
    spark.createDataFrame([(feed, table, partition, settled) for partition in chosen], bronze.MERGES_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(store.merges)


def compact_bronze(spark: SparkSession, store: bronze.BronzeStore, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files in all bronze tables; per partition, its rows and its data files before and after.

    Batches from the first unfinished one on are left for a later call.
    """
    ledger = bronze.read_ledger(spark, store)
    unsettled = bronze.open_batches(ledger) + bronze.open_reloads(bronze.read_deliveries(spark, store))
    settled = min([*unsettled, bronze.next_batch(spark, store)]) - 1
    out = spark.createDataFrame([], "table_name string, UF string, ANO_CMPT string, rows long, files_before long, "
                                    "files_after long")
    for feed, table in bronze.bronze_tables(ledger):
        if bronze.read_bronze(spark, store, table) is None:
            continue
        before = partition_files(spark, store, feed, table).select("partition", F.col("files").alias("files_before"))
        if settled:
            merge_table(spark, store, feed, table, settled, file_bytes)
        after = partition_files(spark, store, feed, table).withColumnRenamed("files", "files_after")
        out = out.unionByName(after.join(before, "partition").select(*out.columns))
    return out
