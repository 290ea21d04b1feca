"""Named input tables stored as ``<folder>/<name>.parquet``, and written intermediate tables.

Every reader selects columns by name, so the parquet scan reads only what a job uses
(column pruning) and receives its filters (predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAD_CURVE = "load_curve"
CONTRACTS = "contracts"
TARIFF_RATES = "tariff_rates"
CUSTOMER_BASE = "customer_base"
NOTICES = "notices"
NOTICE_ARCHIVES = "notice_archives"
LOCKED_ARCHIVES = "locked_archives"
EXTRACTED_FILES = "extracted_files"
INVOICES = "invoices"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def load_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw interval readings: ``meter_id, ts, quantity, value, step`` as text, ``received_at``."""
    return read_table(spark, tables_dir, LOAD_CURVE)


def contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CONTRACTS)


def tariff_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TARIFF_RATES)


def customer_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CUSTOMER_BASE)


def notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NOTICES)


def notice_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NOTICE_ARCHIVES)


def locked_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Password-protected archives, in the columns of ``notice_archives``."""
    return read_table(spark, tables_dir, LOCKED_ARCHIVES)


def extracted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXTRACTED_FILES)


def invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INVOICES)


def write_and_read(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as parquet to a fresh ``path`` and return the table read back.

    Reading the written table cuts the lineage: later stages restart from these files, not
    from the whole upstream plan, when an executor is lost.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
