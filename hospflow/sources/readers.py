"""Reading landing files of mixed formats into one table aligned by column name.

Spark tasks open the files themselves, in pieces of bounded size, so any number of files is read in one pass without their paths
ever reaching the driver. What the driver learns is the names of the columns.

* csv: Latin-1 with a header row.  Each file may use its own separator and
  column order.  The separator is scored from the first line with column
  expressions.  Values stay text (leading zeros survive) and take their
  names from their own file's header.
* json: Latin-1 json lines, every value as text; nested values as json.  A
  malformed line becomes a row without values.
* parquet: the embedded schemas merged, every value as text.

A file that can't be read gives no rows and never stops the others.  Every
row keeps the logical path of its file in ``source_path``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hospflow.functions.names import last_segment
from hospflow.sources.landing import _filesystem

LATIN1 = "ISO-8859-1"
# Separators recognised in a header line, in tie-breaking order.
SEPARATOR_CANDIDATES = [",", ";", "\t", "|"]
# Control characters that no header line of a text file holds.
NOT_TEXT = r"[\x00-\x08\x0E-\x1F]"
# Text files are read in pieces of this size; a small file weighs as much as this many bytes when pieces are dealt to tasks.
PIECE_BYTES = 64 << 20
OPENING_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20


def _first_line(uri: str) -> str | None:
    fs, path = _filesystem(uri)
    try:
        with fs.open_input_stream(path) as stream:
            chunks = []
            while chunk := stream.read(65536):
                chunks.append(chunk)
                if b"\n" in chunk:
                    break
            buf = b"".join(chunks)
    except OSError:
        return None
    if not buf:
        return None
    return buf.split(b"\n", 1)[0].rstrip(b"\r").decode("latin-1")


def _length(uri: str) -> int:
    fs, path = _filesystem(uri)
    return fs.get_file_info(path).size or 0


def _header_batches(batches):
    for pdf in batches:
        yield pd.DataFrame({"path": pdf["path"], "physical": pdf["physical"], "length": [_length(p) for p in pdf["physical"]],
                            "header": [_first_line(p) for p in pdf["physical"]]})


def fetch_headers(files: DataFrame) -> DataFrame:
    """Length and first line of each file (``path``, ``physical`` in, ``length``, ``header`` added)."""
    return files.select("path", "physical").mapInPandas(_header_batches, "path string, physical string, length long, header string")


def detect_separator(header: Column) -> Column:
    """The most frequent candidate separator outside double quotes; comma when none.

    Ties go to the earlier candidate in ``SEPARATOR_CANDIDATES``.
    """
    unquoted = F.regexp_replace(header, '"[^"]*"', "")
    scored = [F.struct((F.length(unquoted) - F.length(F.replace(unquoted, F.lit(sep), F.lit(""))))
                       .alias("n"), F.lit(-i).alias("rank"), F.lit(sep).alias("sep"))
              for i, sep in enumerate(SEPARATOR_CANDIDATES)]
    best = F.array_max(F.array(*scored))
    return F.when(best["n"] > 0, best["sep"]).otherwise(F.lit(","))


def csv_dialects(files: DataFrame) -> DataFrame:
    """Per csv file: its place and length, its separator and header column names."""
    headers = fetch_headers(files).where(F.col("header").isNotNull() & ~F.col("header").rlike(NOT_TEXT))
    sep = detect_separator(F.col("header"))
    cols = F.transform(F.split(F.col("header"), F.concat(F.lit("\\Q"), sep, F.lit("\\E"))),
                       lambda c: F.regexp_replace(c, '^"|"$', ""))
    return headers.select("path", "physical", "length", sep.alias("sep"), cols.alias("columns"))


def _dealt(pieces: DataFrame, weight: Column) -> DataFrame:
    """Pieces of files spread over as many tasks as they weigh; files whose names begin alike go to the same task or the next.

    Names begin with table, state and year, so a task's rows belong to few partitions of the table they are stored in.
    """
    tasks = pieces.agg(F.ceil(F.sum(weight + OPENING_BYTES) / PIECE_BYTES)).first()[0] or 1
    return pieces.repartitionByRange(max(int(tasks), pieces.sparkSession.sparkContext.defaultParallelism), last_segment("path"), "path", "start")


def _lines(uri: str, start: int, end: int) -> Iterator[list[str]]:
    """Lists of the lines that begin from byte ``start`` to before byte ``end``; nothing more if the file can't be read."""
    fs, path = _filesystem(uri)
    try:
        with fs.open_input_file(path) as file:
            # A line that begins right at the start follows a line end, so reading begins one byte before.
            at = max(0, start - 1)
            file.seek(at)
            passing, held = start > 0, bytearray()
            while at < end:
                chunk = file.read(CHUNK_BYTES)
                cut = len(held) + chunk.rfind(b"\n") + 1 if chunk else len(held)
                held += chunk
                if chunk and b"\n" not in chunk:
                    continue
                last = held.find(b"\n", max(0, end - 1 - at)) + 1
                if 0 < last < cut:  # the lines behind this one begin at the end or later
                    cut = last
                found = held[:cut].decode("latin-1").split("\n")
                if not found[-1]:
                    found.pop()
                yield found[1:] if passing else found
                passing, at = False, at + cut
                del held[:cut]
                if not chunk:
                    return
    except FileNotFoundError:
        return


def _text_lines(pieces: DataFrame, header: bool) -> DataFrame:
    """One row per line that isn't blank: ``source_path``, ``sep``, ``at`` (both as given) and ``line``, without header lines."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_pylist():
                first = header and piece["start"] == 0
                for lines in _lines(piece["physical"], piece["start"], min(piece["length"], piece["start"] + PIECE_BYTES)):
                    if first:
                        lines, first = lines[1:], False
                    if header:  # csv lines may also end with a carriage return
                        lines = [part for line in lines for part in line.split("\r")]
                    lines = [line for line in lines if line and not line.isspace()]
                    places = np.tile(np.array(piece["at"], np.int32), len(lines))
                    yield pa.RecordBatch.from_pydict({
                        "source_path": pa.array([piece["path"]] * len(lines), pa.string()), "sep": pa.array([piece["sep"]] * len(lines), pa.string()),
                        "at": pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1) * len(piece["at"]), pa.int32()), pa.array(places)),
                        "line": pa.array(lines, pa.string())})

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(PIECE_BYTES).cast("long"))
    dealt = _dealt(pieces.withColumn("start", F.explode(starts)), F.least(F.col("length") - F.col("start"), F.lit(PIECE_BYTES)))
    return dealt.mapInArrow(read, "source_path string, sep string, at array<int>, line string")


def _csv_values(line: Column, sep: str, width: int) -> Column:
    """The values of a csv line by position, parsed once."""
    schema = ", ".join(f"_p{i} string" for i in range(width))
    options = {"sep": sep, "quote": '"', "escape": "\\", "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "maxColumns": str(max(2 * width, 20480))}
    parsed = F.array(F.from_csv(line, schema, options))
    return F.get(F.transform(parsed, lambda row: F.array(*[row[f"_p{i}"] for i in range(width)])), 0)


def _distinct_names(names: DataFrame) -> list[str]:
    return [r.name for r in names.distinct().orderBy("name").collect()]


def read_csv(spark: SparkSession, files: DataFrame) -> DataFrame | None:
    """All csv files (``path``, ``physical``) aligned by header name; None if none has a header.

    The first lines are fetched once and checkpointed.  Each line carries the positions of all column names in its file's
    header, so rows meet their header without a join, however many files there are.
    """
    dialects = csv_dialects(files).checkpoint()
    names = _distinct_names(dialects.select(F.explode("columns").alias("name")))
    if not names:
        return None
    widths = {r.sep: r.width for r in dialects.groupBy("sep").agg(F.max(F.size("columns")).alias("width")).collect()}
    at = F.array(*[(F.array_position("columns", n).cast("int") - 1) for n in names])
    lines = _text_lines(dialects.select("path", "physical", "length", "sep", at.alias("at")), header=True)
    values = F.coalesce(*[F.when(F.col("sep") == sep, _csv_values(F.col("line"), sep, width)) for sep, width in sorted(widths.items())])
    return (lines.select("source_path", "at", values.alias("values"))
            .select("source_path", *[F.get("values", F.get("at", i)).alias(n) for i, n in enumerate(names)]))


def _with_length(files: DataFrame) -> DataFrame:
    def measure(batches):
        for pdf in batches:
            yield pdf.assign(length=[_length(p) for p in pdf["physical"]])
    return files.select("path", "physical").mapInPandas(measure, "path string, physical string, length long")


def _plain_pieces(files: DataFrame) -> DataFrame:
    return _with_length(files).select("path", "physical", "length", F.lit("").alias("sep"), F.array().cast("array<int>").alias("at"))


def read_json(spark: SparkSession, files: DataFrame, keep_corrupt: bool = False) -> DataFrame | None:
    """Latin-1 json lines (``path``, ``physical``), every value as text; None if no line holds an object."""
    lines = _text_lines(_plain_pieces(files).checkpoint(), header=False)
    names = _distinct_names(lines.select(F.explode(F.json_object_keys("line")).alias("name")))
    if not names:
        return None
    if not keep_corrupt:
        lines = lines.where(F.json_object_keys("line").isNotNull())
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return lines.select("source_path", F.from_json("line", schema).alias("values")).select(
        "source_path", *[F.col("values").getField(n).alias(n) for n in names])


def _number_text(value: float) -> str:
    """A floating-point number as Spark writes it."""
    if value != value or value in (float("inf"), float("-inf")):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(value)]
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return np.format_float_positional(value, unique=True, trim="0")
    digits, power = np.format_float_scientific(value, unique=True, trim="0").split("e")
    return f"{digits}E{int(power)}"


def _as_text(column: pa.Array) -> pa.Array:
    """Values as text: dates as yyyyMMdd, nested values as json."""
    kind = column.type
    if pa.types.is_null(kind):
        return column.cast(pa.string())
    if pa.types.is_date(kind) or pa.types.is_timestamp(kind):
        return pc.strftime(column.cast(pa.date32()), format="%Y%m%d")
    if pa.types.is_floating(kind):
        return pa.array([None if v is None else _number_text(np.float32(v) if kind.bit_width == 32 else v) for v in column.to_pylist()], pa.string())
    if pa.types.is_nested(kind):
        return pa.array([None if v is None else json.dumps(v, default=str, ensure_ascii=False) for v in column.to_pylist()], pa.string())
    return column.cast(pa.string())


FOOTERS_SCHEMA = "path string, physical string, names array<string>, sizes array<long>"


def _parquet_footers(batches):
    for pdf in batches:
        rows = []
        for path, uri in zip(pdf["path"], pdf["physical"], strict=True):
            fs, place = _filesystem(uri)
            try:
                with fs.open_input_file(place) as file:
                    known = pq.ParquetFile(file)
                    sizes = [known.metadata.row_group(i).total_byte_size for i in range(known.num_row_groups)]
                    rows.append((path, uri, known.schema_arrow.names, sizes))
            except (OSError, pa.ArrowInvalid):
                continue
        yield pd.DataFrame(rows, columns=["path", "physical", "names", "sizes"])


def read_parquet(spark: SparkSession, files: DataFrame) -> DataFrame | None:
    """Parquet files (``path``, ``physical``) with merged schemas, every value as text; None if none is readable."""
    footers = files.select("path", "physical").mapInPandas(_parquet_footers, FOOTERS_SCHEMA).checkpoint()
    names = _distinct_names(footers.select(F.explode("names").alias("name")))
    if not names:
        return None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_pylist():
                fs, place = _filesystem(piece["physical"])
                try:
                    with fs.open_input_file(place) as file:
                        for rows in pq.ParquetFile(file).iter_batches(batch_size=8192, row_groups=[piece["start"]]):
                            have = set(rows.schema.names)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([piece["path"]] * len(rows), pa.string()),
                                 *[_as_text(rows.column(n)) if n in have else pa.nulls(len(rows), pa.string()) for n in names]],
                                ["source_path", *names])
                except (OSError, pa.ArrowInvalid):
                    continue

    groups = _dealt(footers.select("path", "physical", F.posexplode("sizes").alias("start", "size")), F.col("size"))
    return groups.mapInArrow(read, T.StructType([T.StructField(n, T.StringType()) for n in ("source_path", *names)]))


def file_columns(files: DataFrame) -> DataFrame:
    """The columns (``path``, ``name``) that each file of any format (``path``, ``physical``, ``extension``) brings."""
    csv, json_lines, parquet = [files.where(F.col("extension") == e).select("path", "physical") for e in ("csv", "json", "parquet")]
    lines = _text_lines(_plain_pieces(json_lines).checkpoint(), header=False)
    return (csv_dialects(csv).select("path", F.explode("columns").alias("name"))
            .unionByName(lines.select(F.col("source_path").alias("path"), F.explode(F.json_object_keys("line")).alias("name")).distinct())
            .unionByName(parquet.mapInPandas(_parquet_footers, FOOTERS_SCHEMA).select("path", F.explode("names").alias("name"))))


def _readable(uri: str, extension: str) -> bool:
    """Whether a file that gave no row is a sound file of its format all the same."""
    fs, path = _filesystem(uri)
    try:
        if extension == "parquet":
            with fs.open_input_file(path) as file:
                pq.read_schema(file)
            return True
    except (OSError, pa.ArrowInvalid):
        return False
    header = _first_line(uri)
    return extension == "csv" and header is not None and not re.search(NOT_TEXT, header)


def readable_without_rows(files: DataFrame) -> DataFrame:
    """Of the given files (``path``, ``physical``, ``extension``), those that are sound though they hold no row."""
    def check(batches):
        for pdf in batches:
            sound = [_readable(uri, ext) for uri, ext in zip(pdf["physical"], pdf["extension"], strict=True)]
            yield pdf.loc[sound, ["path"]]
    return files.select("path", "physical", "extension").mapInPandas(check, "path string")


def _union(parts: list[DataFrame | None]) -> DataFrame | None:
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def read_landing(spark: SparkSession, files: DataFrame) -> DataFrame | None:
    """Read files of every supported format (``path``, ``physical``, ``extension``)."""
    formats = {r.extension for r in files.select("extension").distinct().collect()}
    readers = {"csv": read_csv, "json": read_json, "parquet": read_parquet}
    return _union([read(spark, files.where(F.col("extension") == extension)) for extension, read in readers.items() if extension in formats])


def align(df: DataFrame | None, spark: SparkSession, columns: list[str]) -> DataFrame:
    """Select ``columns`` as text, NULL where the data lacks one."""
    if df is None:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        return spark.createDataFrame([], schema)
    present = set(df.columns)
    return df.select(*[F.col(c).cast("string").alias(c) if c in present
                       else F.lit(None).cast("string").alias(c) for c in columns])


def read_declared_csv(spark: SparkSession, files: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """CSV files (``path``, ``physical``) in a declared layout: all-text schema, comma, '"' quote, '\\' escape, header."""
    lines = _text_lines(_plain_pieces(files).checkpoint(), header=True)
    return (lines.select("source_path", _csv_values(F.col("line"), ",", len(columns)).alias("values"))
            .select("source_path", *[F.get("values", F.lit(i)).alias(c) for i, c in enumerate(columns)]))
