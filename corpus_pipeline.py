"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that the one before it kept, as `stage(spark, docs, folder)`, and returns them with the same
columns. Between stages the documents are written as Parquet, so a failure costs one stage at most. The last stage returns
each document as often as the mix takes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospflow.llm import contamination, line_dedup, mixing, near_duplicates, quality
from hospflow.llm.tables import stored
from hospflow.llm.text_statistics import text_statistics


def _with_columns_of(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(*[f"`{name}`" for name in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far from others of their language and source."""
    peers = quality.fit_peers(quality.describe(docs, "lang", "source"))
    rows = docs.select(F.struct(*[f"`{name}`" for name in docs.columns]).alias("document"), "lang", "source", text_statistics(F.col("text")).alias("statistics"))
    return quality.judge(rows, peers).where("kept").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out the lines that ten or more documents share; `n_chars` follows the text."""
    cut = line_dedup.drop_shared_lines(docs, min_documents=10)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _with_columns_of(docs, cut)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near duplicates of one another, keep the one with the smallest id.

    Repeated rows become one. An id that stands for several texts is as many documents, and those without an id come last.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    groups = near_duplicates.near_duplicate_groups(docs.select(name.alias("name"), "text"), document="name", width=5, percent=80)
    others = groups.where("name != component_id").select("name.*").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("other.id")) & (F.xxhash64(docs.text) == F.col("other.text"))
    return _with_columns_of(docs, docs.dropDuplicates(["doc_id", "text"]).join(others.alias("other"), same, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten successive words of a benchmark item."""
    found = contamination.find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)
    return _with_columns_of(docs, found.where("n_hit = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words stand to each other as 1, 2, 3 in turn."""
    return mixing.mix(docs, weights=(1, 2, 3))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table in the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
