"""Whole-table jobs on the text tables: each runs one operator with its production parameters."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcost.llm.credentials import LEARNT, find_secrets
from gridcost.llm.cross_entropy import loss_differences
from gridcost.llm.decontamination import benchmark_hits
from gridcost.llm.line_dedup import drop_shared_lines
from gridcost.llm.lexical_ranking import rank_documents
from gridcost.llm.license_notices import find_notices
from gridcost.llm.near_duplicates import near_duplicate_classes
from gridcost.llm.pseudonyms import pseudonymise
from gridcost.llm.quality import judge_quality
from gridcost.llm.repeated_passages import drop_repeated_passages
from gridcost.llm.sized_joins import beside_texts
from gridcost.llm.source_mix import interleave_sources
from gridcost.llm.warc import archive_pages, read_archives
from gridcost.session import new_run_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, histogram distances and the verdict of the quality rules for each document."""
    return judge_quality(_table(spark, tables, "documents"))


def shared_lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: lines, lines taken out because many documents share them, hash of the rest."""
    docs = _table(spark, tables, "documents").select(
        "doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines")
    )
    return drop_shared_lines(docs, count_col="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they come from."""
    hits = benchmark_hits(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    n_hit = F.aggregate(F.zip_with("hit_to", "hit_from", lambda b, a: (b - a).cast("long")), F.lit(0).cast("long"), lambda s, x: s + x)
    return hits.select(
        F.col("doc").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.size("hit_from") > 0).alias("contaminated"),
    )


def source_order(spark: SparkSession, tables: str) -> DataFrame:
    """The place of each document in a mix of all sources at tempered weights."""
    return interleave_sources(_table(spark, tables, "documents").select("doc_id", "source"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its number of distinct shingles and the smallest id of its near-duplicates."""
    classes = near_duplicate_classes(_table(spark, tables, "documents"))
    return classes.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, words in passages that occur elsewhere too, hash of the others."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    kept = drop_repeated_passages(docs, count_cols=("n_words", "n_removed"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, places of exact license phrases, and labels of all notices found."""
    found = find_notices(_table(spark, tables, "documents"))
    return found.selectExpr("doc AS doc_id", "n_words", "notices", "filter(notices, x -> x.exact) AS base").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.score), 0D) AS score",
        "notices",
    )


def target_likeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: is it more like documents labelled good and harmless, or like all of them?"""
    labels = _table(spark, tables, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    )
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    labelled = docs.join(beside_texts(labels, otherwise="merge"), F.col("doc_id") == F.col("labelled"), "left")
    return loss_differences(labelled, "good").withColumnRenamed("doc", "doc_id")


def documents_pseudonymised(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were.

    The setting ``spark.gridcost.pseudonyms.secret`` holds the key (Spark masks settings of such a
    name in its logs). Without one, a new key is drawn, so values are linked within this result only.
    """
    key = spark.conf.get("spark.gridcost.pseudonyms.secret", None) or token_hex(32)
    return pseudonymise(_table(spark, tables, "documents"), key, count_col="n_replaced")


def page_records(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to web archives, reads these back, and tells what each record says."""
    place = new_run_dir(spark, "page_archives")
    archive_pages(_table(spark, tables, "pages")).write.parquet(place)
    page = lambda c: F.expr(f"try_cast(replace({c}, 'urn:page:', '') AS long)")
    return read_archives(spark.read.parquet(place)).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "error",
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many secrets are written as such, and where these and others of like format are."""
    found = find_secrets(_table(spark, tables, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["from"], s["to"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("doc").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        _sha256(listed(F.filter("secrets", lambda s: s["kind"] != LEARNT))).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def benchmark_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match the terms of each benchmark item best."""
    docs, items = (_table(spark, tables, t) for t in ("documents", "benchmark"))
    return rank_documents(docs, items).select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
