"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.session import new_run_dir

# Links that a task holds before it drops those that connect nothing new.
HELD_LINKS = 500_000


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), and for each of them the smallest node it is connected with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = label.copy()
        np.minimum.at(low, x, label[y])
        np.minimum.at(low, y, label[x])
        low = low[low]
        if (low == label).all():
            return nodes, nodes[label]
        label = low


def _needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link for each node of a task that has others to connect it with."""
    held = [np.empty((0, 2), np.int64)]
    for batch in batches:
        held.append(np.column_stack([batch.column(c).to_numpy() for c in ("a", "b")]))
        if sum(map(len, held)) > HELD_LINKS:
            held = [np.column_stack(joined(*np.concatenate(held).T))]
    nodes, label = joined(*np.concatenate(held).T)
    yield pa.record_batch([nodes[nodes != label], label[nodes != label]], names=["a", "b"])


def fewer_links(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same nodes, about one for each node instead of one for each meeting.

    Tasks first thin out what they read, then once more what has come together about each node.
    """
    links = links.select("a", "b").mapInArrow(_needed, "a long, b long")
    return links.repartition("a").mapInArrow(_needed, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the nodes of ``links`` (a, b: long).

    Every node repeatedly takes the smallest label around it, then the label of that label, so
    long chains shrink by half each time. Each pass is written before the next one reads it.
    """
    spark = links.sparkSession
    place = new_run_dir(spark, "components")
    nodes = links.select("a").union(links.select("b")).distinct()
    fewer_links(links).write.parquet(f"{place}/needed")
    links = spark.read.parquet(f"{place}/needed")
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.union(nodes.select("a", F.col("a").alias("b"))).distinct().write.parquet(f"{place}/links")
    both = spark.read.parquet(f"{place}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{place}/labels-{step}")
        labels = spark.read.parquet(f"{place}/labels-{step}")
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        moved = near.join(labels.select(F.col("node").alias("near"), "component"), "near")
        moved = moved.select(F.col("a").alias("node"), F.least("near", "component").alias("component"))
        changed = moved.join(labels.withColumnRenamed("component", "was"), "node").where("component <> was")
        if changed.isEmpty():
            return labels
        labels, step = moved, step + 1
