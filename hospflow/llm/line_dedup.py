"""Drop lines that many documents share.

Each document sends one row per distinct line: the line's hash, the document's key and where the line stands. The rows are
range-partitioned and sorted by line, then document, so a line that fills a third of the corpus spreads over several
tasks, and each task reads its rows once, in order. What comes back to a document is a compressed bitmap with one bit per
line, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hospflow.llm.tables import schema_with, stored

_SPACE = b" \t\n\x0b\x0c\r"
_ROW = "line long, document long, places binary, n_lines int, n int"


def document_key(document: str, text: str) -> Column:
    """Names a document by id and text, so that repeated rows count as one document and a null id does no harm."""
    return F.xxhash64(F.col(document).cast("string"), F.col(text))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct line of a document, whatever its case or outer white space; blank lines have none."""
    for batch in batches:
        out: list[tuple] = []
        for document, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            where: dict[bytes, list[int]] = {}
            lines = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split(b"\n")
            for place, line in enumerate(lines):
                if key := line.strip(_SPACE):
                    where.setdefault(key, []).append(place)
            out += [(xxhash.xxh3_64_intdigest(key), document, np.array(places, np.int32).tobytes(), len(lines)) for key, places in where.items()]
        lines, documents, places, sizes = zip(*out, strict=True) if out else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array(lines, np.uint64).view(np.int64)), pa.array(documents, pa.int64()), pa.array(places, pa.binary()), pa.array(sizes, pa.int32()), pa.array(np.ones(len(out), np.int32))],
            names=["line", "document", "places", "n_lines", "n"])


def _frequent(least: int):
    """Read sorted rows and pass on those of lines that `least` documents have; a repeated document counts once.

    n = 0: decided. A task's first and last line may go on in the next task: their rows, or at least their number, come
    out with n > 0 and are added up afterwards. No more than `least` rows of a line wait in memory beyond a batch.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = last_document = None  # the task's first line; the line and document that were being read
        seen, waiting = 0, None  # rows of that line so far; those not passed on yet
        for rows in batches:
            again = (rows["line"] == rows["line"].shift(fill_value=last or 0)) & (rows["document"] == rows["document"].shift(fill_value=last_document or 0))
            again[:1] &= last is not None
            rows = rows[~again]
            if not len(rows):
                continue
            last_document = rows["document"].iloc[-1]
            if waiting is not None:
                rows = pd.concat([waiting, rows], ignore_index=True)
                seen -= len(waiting)
            lines = rows["line"].to_numpy()
            first = lines[0] if first is None else first
            begins = np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]]))
            sizes = np.diff(np.append(begins, len(lines)))
            sizes[0] += seen if lines[0] == last else 0
            total = np.repeat(sizes, np.diff(np.append(begins, len(lines))))
            last, seen = lines[-1], int(sizes[-1])
            edge = lines == first
            yield rows[edge]
            yield rows[~edge & (total >= least)].assign(n=0)
            waiting = rows[(lines == last) & (total < least)] if last != first and seen < least else None
        if waiting is not None:
            yield waiting
        elif last != first:
            yield pd.DataFrame({"line": [last], "document": [0], "places": [None], "n_lines": [0], "n": [seen]})

    return read


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, dropped = [], []
        for n_lines, places in zip(batch.column("n_lines").to_pylist(), batch.column("places").to_pylist(), strict=True):
            keep = np.ones(n_lines, bool)
            keep[np.frombuffer(b"".join(places), np.int32)] = False
            kept.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            dropped.append(int(n_lines - keep.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())], names=["document", "n_dropped", "keep"])


def line_bitmaps(docs: DataFrame, *, document: str = "doc_id", text: str = "text", min_documents: int = 10) -> DataFrame:
    """For each document that loses lines: its `document_key`, `n_dropped` and `keep`, a zlib-compressed bit per line.

    Lines are equal if they are after lower-casing A-Z and stripping white space at both ends. A line found in at least
    `min_documents` documents goes from all of them. Blank lines stay.
    """
    lines = docs.select(document_key(document, text).alias("document"), F.col(text).alias("text")).mapInArrow(_lines, _ROW)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartitionByRange(partitions, "line", "document").sortWithinPartitions("line", "document")
    found = stored(ordered.mapInPandas(_frequent(min_documents), _ROW), "frequent-lines")
    cut = found.where("n > 0").groupBy("line").agg(F.sum("n").alias("total")).where(F.col("total") >= min_documents)
    gone = found.where("n = 0").unionByName(found.where("n > 0 and places is not null").join(cut, "line", "left_semi"))
    return gone.groupBy("document").agg(F.first("n_lines").alias("n_lines"), F.collect_list("places").alias("places")).mapInArrow(_bitmaps, "document long, n_dropped long, keep binary")


def drop_shared_lines(docs: DataFrame, *, document: str = "doc_id", text: str = "text", min_documents: int = 10) -> DataFrame:
    """Every document without the lines that `min_documents` documents share (see `line_bitmaps`), the others joined by \\n.

    All columns stay; `n_lines` (before dropping) and `n_dropped` are added or replaced. A null text is one blank line and
    stays null; a text that loses every line becomes empty.
    """
    names = [name for name in docs.columns if name.lower() not in ("n_lines", "n_dropped")]
    bitmaps = line_bitmaps(docs, document=document, text=text, min_documents=min_documents)
    rows = docs.select(document_key(document, text).alias("document"), F.struct(*[f"`{name}`" for name in names]).alias("row"), F.col(text).alias("text"))
    rows = rows.join(bitmaps, "document", "left").select("row", "text", "keep", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"))
    schema = schema_with(rows.drop("keep", "n_dropped"), "n_lines long, n_dropped long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
                sizes.append((text or "").count("\n") + 1)
                if keep is not None:
                    marks = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=sizes[-1])
                    text = "\n".join(line for line, kept in zip(text.split("\n"), marks, strict=True) if kept)
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), batch.column("n_dropped")], names=["row", "text", "n_lines", "n_dropped"])

    return rows.mapInArrow(cut, schema).select(*[F.col("text").alias(name) if name == text else F.col("row")[name].alias(name) for name in names], "n_lines", "n_dropped")
