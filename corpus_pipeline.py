"""From raw documents to a training mix, in five stages that each write their result.

Every stage takes ``(spark, docs, tables)`` and returns a DataFrame; :func:`run` writes it as
Parquet in the shared work folder and hands the written table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcost.llm.decontamination import benchmark_hits
from gridcost.llm.line_dedup import drop_shared_lines
from gridcost.llm.near_duplicates import near_duplicate_classes
from gridcost.llm.quality import drop_low_quality
from gridcost.llm.sized_joins import beside_texts, without_rows
from gridcost.llm.source_mix import interleave_sources
from gridcost.session import new_run_dir


def _written(rows: DataFrame, name: str) -> DataFrame:
    place = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(place)
    return rows.sparkSession.read.parquet(place)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in the one column of ``rejected``."""
    return without_rows(docs, F.col("doc_id"), _written(rejected, "rejected"))


def _one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, the smallest, for each ``doc_id``; rows without an id stay."""
    repeated = docs.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 AND id IS NOT NULL").select("id")
    repeated = _written(repeated, "repeated")
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    chosen = rows.join(beside_texts(repeated), "id", "left_semi").groupBy("id").agg(F.min("row").alias("row"))
    return without_rows(docs, F.col("doc_id"), repeated).unionByName(chosen.select("row.*"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return drop_shared_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates, in one row."""
    return _one_row_each(_without(docs, near_duplicate_classes(docs).where("component <> doc").select("doc")))


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return _without(docs, hits.where(F.size("hit_from") > 0).select("doc"))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their place in a mix of the sources at tempered weights."""
    return interleave_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``; the mix is read in the order of ``mix_order``."""
    place = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
