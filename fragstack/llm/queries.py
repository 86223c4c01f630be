"""Corpus jobs over a folder of tables: each takes the session and the folder and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and ``labels`` (doc_id,
quality, toxic) as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragstack.llm import (decontaminate, importance, labelled, line_dedup, line_quality, mixing, near_dedup, neighbours, repeats,
                           secret_scan, sharding, toxicity, url_filter)
from fragstack.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and which items they come from."""
    found = decontaminate.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    planned = mixing.plan_mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document loses because an earlier document holds them, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and the bytes of text in that shard."""
    return sharding.shard(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "shard", "shard_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its smallest doc_id."""
    found = near_dedup.near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
    named = lambda c: F.when(F.col(c) != near_dedup.LAST, F.col(c))
    return found.select(named("place").alias("doc_id"), named("class_id").alias("class_id"))


def _classified(scores: DataFrame, folds: int, held: int) -> DataFrame:
    held_out = F.coalesce(labelled.fold(F.col("doc_id"), folds) == held, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def with_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the probability ``score`` of being toxic, learned from two thirds of the labels in ``folder``."""
    labels = read_table(spark, folder, "labels").filter(labelled.fold(F.col("doc_id"), 3) != 1)
    return toxicity.score_toxicity(docs, labelled.labelled_sample(docs, labels, "toxic", toxicity.MAX_LABELLED))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a third of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _classified(with_toxicity(spark, docs, folder), 3, 1)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; a quarter of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(labelled.fold(F.col("doc_id"), 4) != 2)
    sample = labelled.labelled_sample(docs, labels, "quality", line_quality.MAX_LABELLED)
    return _classified(line_quality.score_quality(docs, sample), 4, 2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    return url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that every document loses because they repeat an earlier passage, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every 20th embedding."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles the benchmark's texts, and the tenth that is drawn for it."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each known form, a digest of those, and the places of all."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    names = F.array(*map(F.lit, secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("bigint")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
