"""Jobs over a folder that holds the tables `documents`, `benchmark` and `labels` as Parquet.

Each job runs one operator of this package over whole tables and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hospflow.llm import contamination, language_id, language_model, licenses, line_dedup, mixing, near_duplicates, personal_data, quality, token_counts, toxicity

from hospflow.llm.expressions import word_count
from hospflow.llm.tables import stored
from hospflow.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Rows whose document id falls into the part that learning leaves out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because ten or more documents have them, and a digest of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return line_dedup.drop_shared_lines(docs, min_documents=10).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text under a model trained on six sevenths of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _fold(7).alias("held_out"))
    model = language_model.train(docs.where(~F.col("held_out")))
    return language_model.score(docs, model, keep=("doc_id", "held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.find_benchmark_passages(docs, _table(spark, folder, "benchmark"), window=10)
    ids = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), ids.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items", "passages")


def near_duplicates_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word runs or more, directly or through others."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), width=5, percent=80)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels, and the sentences behind it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~_fold(4))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", _fold(4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it stays within what its language and source usually show."""
    rows = quality.describe(_table(spark, folder, "documents"), "doc_id", "lang", "source")
    judged = quality.judge(rows, quality.fit_peers(rows))
    return judged.select("doc_id", "statistics.n_words", "statistics.word_chars", "statistics.n_symbols", "statistics.n_dup_lines", "statistics.n_repeat_words", "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 1, 2, 3 in turn takes."""
    docs = _table(spark, folder, "documents")
    plan = mixing.plan_copies(docs.select(F.col("doc_id").alias("item"), "source", word_count(F.col("text")).alias("size")))
    return plan.select(F.col("item").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states or quotes."""
    return licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers or credentials."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    kinds = personal_data.KINDS[:4]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda one: one["kind"].isin(*kinds))
    return found.select("doc_id", *map(number, kinds), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per source and language that are fit for training.

    All documents are added in a first batch; a second one takes out those that were labelled as of low quality.
    """
    counts = stored(token_counts.count_tokens(_table(spark, folder, "documents"), {"byte-bpe-50k": token_counts.tokenizer_file()}), "token-counts")
    totals = token_counts.TokenTotals(spark, work_dir(spark, "token-totals"))
    totals.commit("documents", counts.withColumn("sign", F.lit(1)))
    poor = _table(spark, folder, "labels").where("quality = 0").select("doc_id").distinct()
    totals.commit("low-quality", counts.join(poor, "doc_id", "left_semi").withColumn("sign", F.lit(-1)))
    return totals.totals()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _fold(4).alias("held_out"))
    found = language_id.identify(docs.drop("lang"), language_id.learn(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "lang_pred", "score")
