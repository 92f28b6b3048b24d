"""Token totals by source, language and tokenizer version, kept current by adding changes.

A batch of changes is a set of signed rows: +1 for a document that comes, -1 for one that goes, and both for a revised one,
with its old and its new count. Only sums per group are stored, in one partition per batch, and the totals are the sums over
all batches. Writing a batch again replaces its partition, so a job that is repeated after a failure counts nothing twice.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospflow.llm.tables import schema_with

#: How byte-level BPE vocabularies of this kind split a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that the pattern would run out of stack.
_LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
GROUPS = ("source", "lang", "tokenizer")
_DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def number_of_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a whole text.

    The pattern makes one piece of white space up to its last character, which belongs to what follows. Very long white
    space is cut off there beforehand, so the count is the same as for the text at once.
    """
    total, at = 0, 0
    for space in _LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : space.start()])) + len(encoding._encode_single_piece(text[space.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def count_tokens(docs: DataFrame, tokenizers: dict[str, str], *, text: str = "text", keep: tuple[str, ...] = ("doc_id", "source", "lang")) -> DataFrame:
    """One row per document and tokenizer version: the columns in `keep`, `tokenizer` and `tokens`.

    `tokenizers` maps version names to .tiktoken rank files, which the driver reads and sends to the workers. Strings that
    look like special tokens are ordinary text. Null and empty texts have 0 tokens.
    """
    files = {}
    for version, path in tokenizers.items():
        with open(path, "rb") as lines:
            files[version] = lines.read()
    sent = docs.sparkSession.sparkContext.broadcast(files)
    rows = docs.select(*keep, F.col(text).alias("text to count"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings = {
            version: tiktoken.Encoding(version, pat_str=PATTERN, special_tokens={}, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})
            for version, ranks in sent.value.items()}
        for batch in batches:
            for version, encoding in encodings.items():
                sizes = [number_of_tokens(encoding, value.as_py() or "") for value in batch.column(len(keep))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([version] * len(sizes), pa.string()), pa.array(sizes, pa.int64())], names=[*keep, "tokenizer", "tokens"])

    return rows.mapInArrow(count, schema_with(rows.select(*keep), "tokenizer string, tokens long"))


class TokenTotals:
    """The totals kept under a folder that all executors reach."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch of rows with `source`, `lang`, `tokenizer`, `tokens` and `sign` (1 or -1).

        A batch that was committed before is replaced, not added again. Null is a group value like any; rows with a null
        sign or count change nothing.
        """
        known = changes.where("sign is not null and tokens is not null")
        sums = known.groupBy(*GROUPS).agg(F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"))
        # A row of zeros, so that a batch revised to hold nothing still replaces what it held.
        nothing = self.spark.range(1).select(*[F.lit(None).cast("string").alias(name) for name in GROUPS], F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens"))
        sums.unionByName(nothing).withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.folder)

    def totals(self) -> DataFrame:
        """Current `documents` and `tokens` per group; groups that have become empty are left out."""
        deltas = self.spark.read.schema(_DELTAS).parquet(self.folder)
        return deltas.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
