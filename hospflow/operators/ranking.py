"""Global ordering without funnelling all rows through one task.

``row_number()`` over a window with no partition key moves every row into a
single partition.  Here the rows are range-partitioned by the sort key
instead; each task numbers its own rows, and the only data gathered is one
count per partition (a bounded table), whose running sums give each
partition's offset.  The sorted rows are checkpointed in between so that both
uses see the same partitioning, even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hospflow.session import checkpoint_dir

_ID_BITS = 33  # monotonically_increasing_id: partition id above bit 33, row index below


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in ``order`` (which must be total)."""
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ID_BITS)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("int"))
            .drop("_pid", "_mid", "_offset"))
