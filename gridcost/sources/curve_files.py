"""Load curves from the semicolon CSV files that the grid operator's portal exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcost.sources.csv import CSV_OPTIONS, file_headers

# Header names of the exported files and the columns they become.
CURVE_HEADER = {
    "Identifiant PRM": "meter_id",
    "Horodate": "ts",
    "Grandeur physique": "quantity",
    "Valeur": "value",
    "Pas": "step",
}

def read_curve_files(spark: SparkSession, path: str, glob: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Raw readings of all usable files under ``path``, and ``path, reason`` of the skipped ones.

    Columns are bound by name, whatever their order, and other columns are left out. All values stay
    text, exactly as they are in the file; they may hold line breaks, so a file is read by one task.
    """
    headers = file_headers(spark, path, glob, tuple(CURVE_HEADER))
    usable = headers.where("reason IS NULL").groupBy("header").agg(F.collect_list("path").alias("paths"))
    columns = [F.col(f"`{name}`").alias(column) for name, column in CURVE_HEADER.items()]
    rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in CURVE_HEADER.values()))
    for group in usable.collect():
        part = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(group["paths"])
        rows = rows.union(part.select(*columns))
    return rows, headers.where("reason IS NOT NULL").select("path", "reason")
