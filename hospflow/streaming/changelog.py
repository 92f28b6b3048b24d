"""Idempotent streaming sinks and the views that read them.

Streaming aggregates run in update mode: each micro-batch emits the groups
whose values changed.  ``ChangelogSink`` appends those rows to a Parquet
table partitioned by micro-batch id, using a dynamic partition overwrite, so
a micro-batch replayed after a failure replaces its own earlier output
instead of adding to it.  ``latest`` reads the current value of every group:
the row of its highest micro-batch id.  ``compact`` folds the changelog into
one snapshot once it has many micro-batches.

State lives in the query's checkpoint (the state store), so a restarted
query resumes from its last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch_id"


class ChangelogSink:
    """``foreachBatch`` writer: each micro-batch's updated rows under its batch id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(self.path))


def latest(spark: SparkSession, path: str, keys: list[str], schema) -> DataFrame:
    """Current value of every group: its row from the highest micro-batch.

    ``schema`` is the schema of the emitted rows (without the batch id).
    Grouping keys may be NULL; NULL is a group of its own.
    """
    columns = [f.name for f in schema.fields]
    values = [c for c in columns if c not in keys]
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    try:
        log = spark.read.schema(full).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    last = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return log.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]) \
        .select(*columns)


def run_available(stream: DataFrame, checkpoint: str, output_mode: str,
                  sink: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
                  fmt: str = "parquet") -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.

    Either ``sink`` (a ``foreachBatch`` function) or a file sink at ``path``.
    The checkpoint holds source offsets and operator state, so running again
    takes only what arrived since.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if sink is not None:
        query = writer.foreachBatch(sink).start()
    else:
        query = writer.format(fmt).option("path", path).start()
    query.awaitTermination()
    return query
