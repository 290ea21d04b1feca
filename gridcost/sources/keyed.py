"""A keyed table kept as successive parquet versions, merged by key.

``merge_by_key`` writes a new version holding the updates plus every old row whose key the
updates do not touch, and never deletes anything. Readers take the newest *committed*
version (one with Spark's ``_SUCCESS`` marker), so a run stopped mid-write leaves the table
as it was, and merging the same updates again yields the same rows (idempotent).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX) :]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(version_path(table_dir, versions[-1]))


def merge_by_key(spark: SparkSession, updates: DataFrame, table_dir: str, keys: list[str]) -> DataFrame:
    """Upsert ``updates`` into the keyed table at ``table_dir``; returns the merged table."""
    versions = committed_versions(spark, table_dir)
    current = spark.read.parquet(version_path(table_dir, versions[-1])) if versions else None
    if current is None:
        merged = updates
    else:
        kept = current.join(updates.select(*keys), keys, "left_anti")
        merged = updates.unionByName(kept.select(*updates.columns))
    fs, _, _ = _fs(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    while fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version_path(table_dir, nxt))):
        nxt += 1  # an uncommitted attempt left a folder; never reuse or remove it
    path = version_path(table_dir, nxt)
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
