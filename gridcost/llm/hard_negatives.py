"""Hard negatives: rows of another label that score close to an anchor's own positives.

Anchors are grouped into clusters of similar direction. For each cluster, a task sorts its rows once by
an upper bound of their score with any member: a row can't be nearer to a member than its angle to the
cluster's centre less the cluster's widest angle. Every member then walks this shared list and stops where the
bound falls below what it has already found. Rows stay where they are; anchors are sent to them in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcost.session import new_run_dir

# Anchors sent to the rows at once, how many of them make a cluster on average, and at most.
BLOCK_ANCHORS = 16_384
CLUSTER_ANCHORS = 128
MOST_ANCHORS = 512
# Rows of a list that are scored first; each further step doubles, up to so many scores.
FIRST_STEP = 256
STEP_SCORES = 4_000_000
# Sums of products below this are exact as doubles.
EXACT = 2.0**52
_LONG = 2**63 - 1


@dataclass
class Searches:
    """Each search wants the best ``k`` rows for one anchor: of its label or of others, within a range of scores."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class AnchorClusters:
    """Anchors of one block in clusters of similar direction (spherical k-means)."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, rounds: int = 5):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norm = np.linalg.norm(vectors, axis=1)
        unit = vectors / np.where(self.norm, self.norm, 1)[:, None]
        centres = unit[::CLUSTER_ANCHORS]
        for _ in range(rounds):
            own = np.argmax(unit @ centres.T, axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, unit)
            length = np.linalg.norm(sums, axis=1)
            centres = np.where(length[:, None] > 0, sums / np.where(length, length, 1)[:, None], centres)
        own = np.argmax(unit @ centres.T, axis=1)
        angle = np.arccos(np.clip(np.einsum("ij,ij->i", unit, centres[own]), -1, 1))
        self.clusters = []
        for c in np.unique(own):
            members = np.flatnonzero(own == c)
            for part in np.array_split(members, -(-len(members) // MOST_ANCHORS)):
                self.clusters.append((centres[c], angle[part].max() + 1e-6, part))


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond 64 bits become the nearest such number."""
    if len(rows) and len(anchors):
        largest = np.linalg.norm(rows, axis=1).max() * np.linalg.norm(anchors, axis=1).max()
        if largest >= EXACT:
            whole = [np.array([[int(x) for x in v] for v in m], object).reshape(m.shape) for m in (rows, anchors)]
            return np.clip(whole[0] @ whole[1].T, -_LONG, _LONG).astype(np.int64)
    return (rows @ anchors.T).astype(np.int64)


class Walk:
    """The best rows that one cluster's searches have found so far, over all lists of one task."""

    def __init__(self, anchors: AnchorClusters, searches: Searches, cluster: tuple[np.ndarray, float, np.ndarray]):
        self.anchors, self.searches = anchors, searches
        self.centre, self.width, members = cluster
        self.own = np.flatnonzero(np.isin(searches.anchor, members))
        self.bar = searches.low[self.own]
        self.search, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norm: np.ndarray) -> None:
        """Sort further rows by their bound and walk them until no search can find a better one."""
        a, s, at, step = self.anchors, self.searches, 0, FIRST_STEP
        width = len(self.centre)
        cosine = vectors[:, :width] @ self.centre / np.where(norm, norm, 1)
        bound = norm * np.cos(np.maximum(np.arccos(np.clip(cosine, -1, 1)) - self.width, 0))
        order = np.argsort(-bound, kind="stable")
        active = np.arange(len(self.own))
        while at < len(ids):
            # A rounding error of the bound is far below a millionth of the lengths it is made of.
            reach = a.norm[s.anchor[self.own[active]]] * (bound[order[at]] + 1e-6 * norm[order[at]] + 1e-6)
            active = active[reach + 1 >= self.bar[active]]
            if not len(active):
                return
            part = order[at : at + min(step, max(1, STEP_SCORES // len(active)))]
            anchor = s.anchor[self.own[active]]
            members, column = np.unique(anchor, return_inverse=True)
            score = _scores(vectors[part, :width], a.vectors[members])[:, column]
            fits = (score >= self.bar[active]) & (score <= s.high[self.own[active]])
            fits &= (labels[part, None] == a.labels[anchor]) == s.same_label
            fits &= ids[part, None] != a.ids[anchor]
            row, col = np.nonzero(fits)
            if len(row):
                self._keep(active[col], score[row, col], ids[part[row]])
            at, step = at + len(part), 2 * step

    def _keep(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        new = (self.search, search), (self.score, score), (self.id, ids)
        search, score, ids = (np.concatenate(x) for x in new)
        order = np.lexsort((ids, -score, search))
        search, score, ids = search[order], score[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        last, keep = place == self.searches.k - 1, place < self.searches.k
        self.bar[search[last]] = score[last]
        self.search, self.score, self.id = search[keep], score[keep], ids[keep]


def _vectors(column: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of a list column as one matrix, at least ``width`` wide; shorter rows end in zeros."""
    length = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(length.max(initial=0)))))
    out[np.arange(out.shape[1]) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(rows: DataFrame, anchors, searches, k: int) -> DataFrame:
    """``search``, ``id``, ``score`` and ``place``: the best ``k`` rows of each search."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = anchors.value
        walks = [Walk(a, searches.value, cluster) for cluster in a.clusters]
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            vectors = _vectors(batch.column("vector"), a.vectors.shape[1])
            norm = np.linalg.norm(vectors, axis=1)
            for w in walks:
                w.add(ids, labels, vectors, norm)
        for w in walks:
            columns = w.own[w.search], w.id, w.score
            yield pa.record_batch([pa.array(x) for x in columns], names=["search", "id", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(walk, "search long, id long, score long")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of the results,
    higher ones come first, ties go by smaller id. An anchor's positives are its best ``positives`` rows of its
    own label. For each, the best ``negatives`` rows of other labels are returned whose score lies within
    ``percent`` of the positive's.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part. Shorter
    vectors are filled up with zeros. A row with the anchor's id is never its positive or negative; other
    repeated rows count each. Of several anchors with one id the smallest row counts. Other columns are ignored.
    """
    spark, sc = rows.sparkSession, rows.sparkSession.sparkContext
    place = new_run_dir(spark, "hard_negatives")
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    usable = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("raw"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("raw").isNotNull() & finite)
    whole = F.transform("raw", lambda x: F.floor(x * scale).cast("double"))
    usable.select("id", "label", "is_anchor", whole.alias("vector")).write.parquet(f"{place}/rows")
    usable = spark.read.parquet(f"{place}/rows")

    anchors = usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    blocks = -(-anchors.count() // block_anchors)
    candidates, found = usable.select("id", "label", "vector"), []
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).select("id", "row.*").toArrow()
        some = some.combine_chunks().to_batches()
        if not some:
            continue
        ids, labels = (some[0].column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
        clusters = AnchorClusters(ids, labels, _vectors(some[0].column("vector")))
        every = np.full(len(ids), _LONG)
        sent = sc.broadcast(clusters), sc.broadcast(Searches(np.arange(len(ids)), -every, every, True, positives))
        near = _best(candidates, *sent, positives).toPandas().sort_values(["search", "place"])
        anchor, score = near["search"].to_numpy(np.int64), near["score"].to_numpy(np.int64)
        low, high = (np.array([p * s for s in score.tolist()], object) for p in percent)
        low, high = (-(-low // 100)).astype(np.int64), (high // 100).astype(np.int64)
        wanted = sc.broadcast(Searches(anchor, low, high, False, negatives))
        pairs = near.assign(search=range(len(near)), anchor_id=ids[anchor])[["search", "anchor_id", "id", "score"]]
        pairs = spark.createDataFrame(
            pa.Table.from_pandas(pairs, pa.schema([(c, pa.int64()) for c in pairs.columns]), preserve_index=False)
        ).toDF("pair", "anchor_id", "positive_id", "positive_score")
        _best(candidates, sent[0], wanted, negatives).join(F.broadcast(pairs), F.col("search") == F.col("pair")).select(
            "anchor_id",
            "positive_id",
            F.col("place").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.parquet(f"{place}/found-{block}")
        found.append(f"{place}/found-{block}")
        for x in (*sent, wanted):
            x.destroy()
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
