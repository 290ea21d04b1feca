"""Interleaving sources at target weights by Pfair scheduling.

Each source is cut into blocks of documents. With weight w, its k-th block may be read from
position (k - 1) / w on and has to be read before position k / w. Serving the released block
with the earliest deadline meets every such window, so after any number of blocks no source is a
whole block away from its target. Windows follow from the exact weights: rounded ones would add
up to whole blocks in large tables.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcost.session import bounded_broadcast

BLOCK_DOCS = 100
# Documents numbered together in one task.
BUCKET_DOCS = 2_000


def block_positions(blocks: Sequence[int], weights: Sequence[float]) -> np.ndarray:
    """Positions of all blocks of the first source, then of the second one, and so on.

    Once a source has run out there is no schedule without gaps that keeps to the weights. From
    there on blocks are read in the order of the middles of their windows, so at any time the
    others are within half a block of where their weights would have them.
    """
    if min(weights) <= 0:
        raise ValueError("weights must be positive")
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    total = sum(parts)
    first = np.concatenate([[0], np.cumsum(blocks)])
    out = np.full(first[-1], -1)
    waiting = {0: [(-(-total // n), i, 0) for i, n in enumerate(parts)]}
    ready: list[tuple[int, int, int]] = []
    position, left = 0, True
    while left:
        for block in waiting.pop(position, []):
            heapq.heappush(ready, block)
        _, i, k = heapq.heappop(ready)
        out[first[i] + k] = position
        position, k = position + 1, k + 1
        release = max(position, k * total // parts[i])
        waiting.setdefault(release, []).append((-(-(k + 1) * total // parts[i]), i, k))
        left = k < blocks[i]
    rest = np.flatnonzero(out < 0)
    source = np.searchsorted(first, rest, "right") - 1
    middle = (rest - first[source] + 0.5) * np.array([total / n for n in parts])[source]
    out[rest[np.lexsort((source, middle))]] = np.arange(position, len(out))
    return out


def source_sizes(docs: DataFrame, source_col: str = "source") -> dict[str | None, int]:
    """Documents of each source, in the order of their names, so that a mix can be repeated."""
    rows = docs.groupBy(F.col(source_col).cast("string").alias("s")).count().collect()
    return {r["s"]: r["count"] for r in sorted(rows, key=lambda r: (r["s"] is not None, r["s"] or ""))}


def tempered_weights(sizes: Mapping[str | None, int], power: float = 0.5) -> dict[str | None, float]:
    """Weights that even out the sizes of the sources (1: as they are, 0: all equal)."""
    return {s: n**power for s, n in sizes.items()}


def interleave_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """``docs`` with ``mix_slot``, the position of the document's block, and ``mix_order``, the
    document's own: reading by ``mix_order`` gives the mix. Columns of these names are replaced.

    Every row stays. Up to the point where the first source runs out, every prefix is within
    one block of the weights; after it, the others keep their proportions. Null is a source like
    any other. Without ``weights`` they are :func:`tempered_weights`; a source without a weight
    is an error. Within a source the order is that of a hash of the id.
    """
    docs = docs.drop("mix_slot", "mix_order")
    sizes = source_sizes(docs, source_col)
    if not sizes:
        return docs.withColumns({c: F.lit(None).cast("long") for c in ("mix_slot", "mix_order")})
    weights = tempered_weights(sizes) if weights is None else {s: w for s, w in weights.items() if s in sizes}
    if missing := sizes.keys() - weights.keys():
        raise ValueError(f"no weight for sources {sorted(map(str, missing))[:10]}")
    spark = docs.sparkSession
    blocks = [-(-n // block_docs) for n in sizes.values()]
    slots = block_positions(blocks, [weights[s] for s in sizes])
    # One row for each source, which the number of its first block stands for, and one for each block.
    first = (np.cumsum(blocks) - blocks).tolist()
    buckets = spark.createDataFrame(
        [(s, at, -(-n // BUCKET_DOCS)) for at, (s, n) in zip(first, sizes.items(), strict=True)],
        "_source string, _first long, _buckets long",
    )
    positions = spark.createDataFrame(pa.table({"_block": np.arange(len(slots)), "_slot": slots}))

    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    own, key = F.col(f"c{names.index(source_col)}").cast("string"), F.xxhash64(f"c{names.index(id_col)}")
    dealt = plain.join(bounded_broadcast(buckets), own.eqNullSafe(F.col("_source"))).withColumn(
        "_bucket", F.pmod(key, F.col("_buckets"))
    )
    # Numbers within a source: those of earlier buckets, then the row's own within its bucket.
    before = Window.partitionBy("_first").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_first", "_bucket").count().select(
        "_first", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    inside = Window.partitionBy("_first", "_bucket").orderBy(key, f"c{names.index(id_col)}")
    numbered = (
        dealt.withColumn("_row", F.row_number().over(inside) - 1)
        .join(offsets, ["_first", "_bucket"])
        .withColumn("_number", F.col("_before") + F.col("_row"))
        .withColumn("_block", F.expr(f"_first + _number div {block_docs}"))
    )
    placed = numbered.join(bounded_broadcast(positions), "_block")
    return placed.select(
        *plain.columns,
        F.col("_slot").alias("mix_slot"),
        (F.col("_slot") * block_docs + F.col("_number") % block_docs).alias("mix_order"),
    ).toDF(*names, "mix_slot", "mix_order")
