"""Reading raw tables as streams.

A table is either one Parquet file or a folder of Parquet files that grows
as new files land.  Both are read with Spark's file stream source, which
records the files it has taken in its checkpoint, so a restarted query takes
only files it has not seen.  A single file is addressed through a one-file
glob because the stream source needs a folder as its base.

A micro-batch takes files up to a number of bytes, not a number of files:
each one costs a commit of every state partition, so many small files would
otherwise cost far more than their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hospflow.sources.landing import _filesystem
from hospflow.sources.tables import table_path


# What one micro-batch reads at most, unless a single file is larger.
BATCH_BYTES = 1 << 30


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a file or a folder."""
    import pyarrow.fs as pafs
    fs, local = _filesystem(path)
    if fs.get_file_info(local).type == pafs.FileType.File:
        return path[:-1] + f"[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The raw table ``name`` of ``folder`` as a streaming DataFrame (schema from the files present)."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(stream_path(path))
