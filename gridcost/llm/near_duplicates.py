"""Exact Jaccard join of word shingles, as classes of linked documents.

A document is the set of its distinct runs of five words. Sets whose similarity reaches the
threshold differ in at most H shingles, a share of their sizes. The universe of shingles is
partitioned by hash into segments, their number set by the size band, so that of any H + 1 units
of tolerance spread over the segments at least one segment of a similar pair stays within its own:
no difference (one unit) or one shingle more or less (two units, found through the segment with
each shingle left out in turn).

Every set files all its segments under its band; and it looks up H + 1 units in its own band and
in the one below, the cheapest first: segments with a shingle that isn't frequent before those
whose shingles are all frequent. One-deletion neighbourhoods cost a key for every shingle, so only
small sets, whose segments are few, file them. Frequencies come from a bounded sample and steer
costs alone.

Sets that met under a key are compared exactly. To spare the square of large groups, each set is
first compared with the one set it meets most often, if their sketches agree. Where sets that met
are in different classes after that, those outside the main class look at the sketches of all that
they met. Only groups that sketches still connect are compared by shingles. Both comparisons work in
tiles of bounded size: every set travels once for each tile that it is compared with, not for each
partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcost.llm.components import connected_components, joined
from gridcost.llm.packed_keys import PART_PAIRS, SCHEMA, pack, unpack
from gridcost.llm.sized_joins import beside_texts
from gridcost.llm.text_arrays import chunks, mixed, span_keys, texts_of, windows_of, words_of
from gridcost.session import new_run_dir

SHINGLE_WORDS = 5
PERCENT = 75
# Bands up to this size file one-deletion neighbourhoods.
SMALL = 64
# Documents sampled to tell frequent shingles; the table has a bit for each hash slot.
SAMPLE_DOCS = 10_000
SLOTS = 1 << 23
# Text bytes whose shingles are worked out at once, and keys that are packed together.
TEXT_BYTES = 1 << 19
PACKED_KEYS = 1_000_000
# Sets on either side of a tile.
TILE = 1024
# Smallest hashes kept of each set, one byte each, and how many have to agree for an early look.
SKETCH, AGREE = 64, 42
# Slots in which sketches of similar sets may differ. Each different shingle changes one slot at most,
# so this is exact for up to 40 of them; above, a similar pair differs in more with a chance below 1e-8.
DIFFER = 40
# Sketches that one task compares on average.
PART_SKETCHES = 100_000

_U = np.uint64


def shingle_sets(batch: pa.RecordBatch, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, one row after another, and where each row begins."""
    found = words_of(texts_of(batch.column("text")))
    count = np.diff(found.first)
    start, key = windows_of(found, words)
    row = np.searchsorted(found.first, start, "right") - 1
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        whole = span_keys(found.key, found.first[short], found.first[short + 1], 2)
        at = np.searchsorted(row, short)
        row, key = np.insert(row, at, short), np.insert(key, at, whole)
    first = np.searchsorted(row, np.arange(batch.num_rows + 1))
    for a, b in zip(first, first[1:], strict=False):
        key[a:b].sort()
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return key[fresh], np.concatenate([[0], np.cumsum(fresh)])[first]


def set_ids(shingle: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set, whatever its order; 0 for an empty one."""
    sums = np.concatenate([[_U(0)], np.cumsum(mixed(shingle ^ _U(0x5851F42D4C957F2D)))])
    size = np.diff(first)
    ids = mixed(sums[first[1:]] - sums[first[:-1]] + size.astype(_U)).view(np.int64)
    return np.where(size > 0, ids, 0)


def sketches(shingle: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each row one byte of the smallest hash in each of SKETCH slots."""
    rows, spread = len(first) - 1, mixed(shingle ^ _U(0x2545F4914F6CDD1D))
    low = np.full(rows * SKETCH, _U(2**64 - 1))
    slot = (spread % _U(SKETCH)).astype(np.int64) + np.repeat(np.arange(rows), np.diff(first)) * SKETCH
    np.minimum.at(low, slot, spread)
    return [x.tobytes() for x in (low >> _U(20)).astype(np.uint8).reshape(rows, SKETCH)]


class Bands:
    """Size bands: a set's similar partners are at most one band away."""

    def __init__(self, percent: int, largest: int):
        self.percent = percent
        low, top = 1, []
        while not top or top[-1] < largest:
            top.append(low * 100 // percent)
            low = top[-1] + 1
        self.top = np.array(top)
        most = self.differences(self.top, self.top * 100 // percent)
        self.small = self.top <= SMALL
        self.segments = np.where(self.small, most // 2 + 1, self.top // 2 + 32)

    def of(self, size: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.top, size)

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The most shingles that two similar sets of these sizes can differ in."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)


def _keys(
    shingle: np.ndarray, first: np.ndarray, band: np.ndarray, bands: Bands, frequent: np.ndarray, needed: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set's segments in ``band`` and the sets they belong to.

    All that a set files if ``needed`` is None, else the cheapest ``needed`` units to look up.
    """
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    segments = bands.segments[band]
    base = np.concatenate([[0], np.cumsum(segments)])
    spread = mixed(shingle + _U(0x632BE59BD9B4E019))
    at = base[row] + ((spread >> _U(33)) % segments[row].astype(_U)).astype(np.int64)
    total = np.zeros(base[-1], _U)
    np.add.at(total, at, spread)
    count = np.bincount(at, minlength=base[-1])
    owner = np.repeat(np.arange(len(size)), segments)
    number = np.arange(base[-1]) - base[owner]
    tag = mixed((band[owner].astype(_U) << _U(40)) + (number.astype(_U) << _U(1)))
    exact, holed = mixed(total ^ tag), mixed((total[at] - spread) ^ tag[at])
    small = bands.small[band]
    if needed is None:
        keep = small[owner] | (count > 0)
        holes = small[row]
        return np.concatenate([exact[keep], mixed(holed[holes])]), np.concatenate([owner[keep], row[holes]])
    rare = np.bincount(at, weights=~frequent[(shingle >> _U(41)).astype(np.int64)], minlength=base[-1])
    # A unit for each segment as it is, and for small sets one more for one shingle's difference.
    cost = np.select([rare > 0, count > 0], [0, 2], 4)
    more = np.flatnonzero(small[owner])
    cost = np.concatenate([cost, np.select([rare[more] > 1, count[more] > 1], [1, 3], 5)])
    unit_owner = np.concatenate([owner, owner[more]])
    order = np.lexsort((cost, unit_owner))
    ranked = unit_owner[order]
    rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
    taken = np.zeros(len(order), bool)
    taken[order[rank < needed[ranked]]] = True
    same, one = taken[: len(owner)], np.zeros(len(owner), bool)
    one[more] = taken[len(owner) :]
    holes = one[at]
    return (
        # The segment as filed; the segment as what is left of a filed one; the filed one as what is left of this.
        np.concatenate([exact[same], mixed(exact[one]), holed[holes]]),
        np.concatenate([owner[same], owner[one], row[holes]]),
    )


def _filed(batches: Iterator[pa.RecordBatch], words: int, percent: int, parts: int, frequent) -> Iterator[pa.RecordBatch]:
    """Packed keys: an owner is a set's id, its lowest bit telling lookups from filed segments."""
    frequent = np.unpackbits(frequent.value).view(bool)
    held: list[tuple[np.ndarray, ...]] = []
    for batch in (c for b in batches for c in chunks(b, size=TEXT_BYTES)):
        shingle, first = shingle_sets(batch, words)
        ids, start = np.unique(set_ids(shingle, first), return_index=True)
        size = np.diff(first)[start]
        start, size, ids = start[size > 2], size[size > 2], ids[size > 2]
        if not len(ids):
            continue
        own = np.concatenate([[0], np.cumsum(size)])
        shingle = shingle[np.arange(own[-1]) + np.repeat(first[start] - own[:-1], size)]
        bands = Bands(percent, int(size.max()))
        band = bands.of(size)
        keys = [_keys(shingle, own, band, bands, frequent, None)]
        owners = [ids & ~1]
        for b in (band, np.maximum(band - 1, 0)):
            needed = bands.differences(size, np.minimum(size, bands.top[b])) + 1
            # Nothing in the band below is large enough: no lookup there.
            needed[(b == band - 1) & (bands.top[b] * 100 < percent * size)] = 0
            if b is not band:
                needed[b == band] = 0
            keys.append(_keys(shingle, own, b, bands, frequent, needed))
            owners.append(ids | 1)
        for (key, owner), who in zip(keys, owners, strict=True):
            held.append((key, owner + sum(len(h[2]) for h in held), who))
        if sum(len(h[0]) for h in held) >= PACKED_KEYS:
            yield from pack(*map(np.concatenate, zip(*held, strict=True)), parts)
            held = []
    if held:
        yield from pack(*map(np.concatenate, zip(*held, strict=True)), parts)


def _meetings(rows: pa.Table) -> pa.Table:
    """Who met under each key: groups with a set that filed it and another that looked it up.

    Groups of the same sets are told once.
    """
    key, owner = unpack(rows)
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    fresh = np.concatenate([[True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])])
    key, owner = key[fresh], owner[fresh]
    begins = np.concatenate([[True], key[1:] != key[:-1]])
    start = np.flatnonzero(begins)
    group = np.cumsum(begins) - 1
    asks = np.add.reduceat(owner & 1, start)
    size = np.diff(np.append(start, len(key)))
    several = np.maximum.reduceat(owner | 1, start) != np.minimum.reduceat(owner | 1, start)
    name = mixed(np.add.reduceat(mixed(owner.view(_U)), start))
    once = np.zeros(len(start), bool)
    once[np.unique(name, return_index=True)[1]] = True
    keep = ((asks > 0) & (asks < size) & several & once)[group]
    return pa.table(
        {"meeting": name.view(np.int64)[group[keep]], "set": owner[keep] | 1, "asks": (owner[keep] & 1).astype(bool)}
    )


def _alike(shared, a, b, percent: int):
    """Whether sets of ``a`` and ``b`` shingles with ``shared`` in common are linked."""
    return 100 * shared >= percent * (a + b - shared)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (set, head) whose sketches x and y agree in most places."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8) for c in ("x", "y"))
        alike = (x == y).reshape(-1, SKETCH).sum(axis=1) >= AGREE
        yield batch.select(["set", "head"]).filter(pa.array(alike))


def _close(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect all sets of different classes whose sizes and sketches allow a link."""
    tile, sets, classes, size = (rows.column(c).to_numpy() for c in ("tile", "set", "component", "size"))
    outer, inner = (rows.column(c).to_numpy() for c in ("outer", "inner"))
    sketch = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.uint8).reshape(-1, SKETCH)
    order = np.argsort(tile, kind="stable")
    start = np.flatnonzero(np.concatenate([[True], np.diff(tile[order]) != 0]))
    nodes, labels = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for members in np.split(order, start[1:]):
        left, right = members[outer[members]], members[inner[members]]
        for first in range(0, len(left), 256):
            some = left[first : first + 256]
            a, b = size[some][:, None], size[right]
            fits = (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (classes[some][:, None] != classes[right])
            x, y = np.nonzero(fits)
            x, y = some[x], right[y]
            most = (size[x] + size[y]) * (100 - percent) // (100 + percent)
            near = (sketch[x] != sketch[y]).sum(axis=1) <= np.minimum(most, DIFFER)
            if near.any():
                node, label = joined(sets[x[near]], sets[y[near]])
                nodes.append(node)
                labels.append(label)
    nodes, labels = joined(np.concatenate(nodes), np.concatenate(labels))
    return pa.table({"a": nodes, "b": labels})


def _placed(member: DataFrame) -> DataFrame:
    """``member`` (group, set, component) of groups with several classes, dealt to rows and columns of tiles.

    Sets outside the main class of a group are dealt to rows, all of them to columns.
    """
    counts = member.groupBy("group", "component").count()
    main = counts.groupBy("group").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.sum("count").alias("inside"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    tiles = lambda n: F.ceil(F.col(n) / TILE).cast("long")
    member = member.join(main.where("outside > 0"), "group").withColumns({"across": tiles("inside"), "down": tiles("outside")})
    return member.withColumns({c: F.pmod(F.xxhash64("set"), n) for c, n in (("row", "down"), ("column", "across"))})


def _tiled(placed: DataFrame, *others: str) -> DataFrame:
    """A row for every ``tile`` of each placed set, with the side or sides it is on.

    An outer set belongs to all tiles of its row; every set belongs to all tiles of its column.
    """
    spots = F.expr(
        """array_union(
            transform(sequence(0L, down - 1), r -> struct(r AS r, column AS c)),
            IF(component <> main, transform(sequence(0L, across - 1), c -> struct(row AS r, c AS c)), array()))"""
    )
    return placed.withColumn("spot", F.explode(spots)).select(
        F.xxhash64("group", "spot").alias("tile"),
        "set",
        "component",
        *others,
        F.expr("component <> main AND spot.r = row").alias("outer"),
        F.expr("spot.c = column").alias("inner"),
    )


def _with_heads(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (set, head) whose shingles x and y are similar."""
    for batch in batches:
        same = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
            both = np.concatenate([x, y])
            both.sort()
            same.append(_alike(int((both[1:] == both[:-1]).sum()), len(x), len(y), percent))
        yield pa.record_batch([batch.column("set"), batch.column("head")], names=["a", "b"]).filter(pa.array(same, pa.bool_()))


def _tile(rows: pa.Table, percent: int) -> pa.Table:
    """Links that connect all outer and inner sets of a tile that are similar, directly or not; one a set."""
    sides = [np.flatnonzero(rows.column(c).to_numpy()) for c in ("outer", "inner")]
    sets, classes = rows.column("set").to_numpy(), rows.column("component").to_numpy()
    parts = [np.frombuffer(x.as_buffer(), _U) for x in rows.column("x")]
    size = np.array([len(x) for x in parts])
    owner = np.repeat(np.arange(len(parts)), size)
    _, column, many = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    common = many[column] > 1
    column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros([len(x) for x in sides], np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        cells = np.zeros((len(parts), width), np.float32)
        cells[owner[a:b], column[a:b] - first] = 1
        shared += cells[sides[0]] @ cells[sides[1]].T
    left, right = sides
    linked = _alike(shared.astype(np.int64), size[left][:, None], size[right][None, :], percent)
    x, y = np.nonzero(linked & (classes[left][:, None] != classes[right][None, :]))
    nodes, label = joined(sets[left][x], sets[right][y])
    return pa.table({"a": nodes[nodes != label], "b": label[nodes != label]})


def _frequent(docs: DataFrame, words: int) -> np.ndarray:
    """Bits of the hash slots of shingles held by three or more of the sampled documents."""
    total = docs.count()
    sample = docs.sample(min(1.0, SAMPLE_DOCS / max(total, 1)), seed=7)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, size=TEXT_BYTES)):
            shingle, many = np.unique(shingle_sets(batch, words)[0], return_counts=True)
            yield pa.record_batch([shingle.view(np.int64), many], names=["shingle", "many"])

    often = sample.mapInArrow(held, "shingle long, many long").groupBy("shingle").agg(F.sum("many").alias("n"))
    slots = often.where("n > 2").select(F.shiftrightunsigned("shingle", 41).cast("int").alias("slot")).distinct()
    bits = np.zeros(SLOTS, np.uint8)
    bits[slots.toPandas()["slot"].to_numpy(np.int64)] = 1
    return np.packbits(bits)


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``doc``, ``n_shingles`` and ``component`` (smallest linked id, directly or not) of every id.

    Words lie between white space, A-Z lower-cased. A text of fewer than ``words`` words is one
    shingle; null, empty and blank texts have none and are linked with nothing. Two documents are
    linked when 100 * shared shingles >= ``percent`` * all their shingles. Rows without an id are
    left out, repeated rows told once.
    """
    spark = docs.sparkSession
    place = new_run_dir(spark, "near_duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows = rows.where("doc is not null")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (c for b in batches for c in chunks(b, size=TEXT_BYTES)):
            shingle, first = shingle_sets(batch, words)
            ids = set_ids(shingle, first)
            columns = [batch.column("doc"), np.where(ids, ids | 1, 0), np.diff(first), pa.array(sketches(shingle, first))]
            yield pa.record_batch(columns, names=["doc", "set", "size", "sketch"])

    rows.mapInArrow(sets, "doc long, set long, size long, sketch binary").distinct().write.parquet(f"{place}/sets")
    sets_of = spark.read.parquet(f"{place}/sets")
    parts = 1 + int((sets_of.agg(F.sum("size")).first()[0] or 0) * 1.1 / PART_PAIRS)
    frequent = spark.sparkContext.broadcast(_frequent(rows, words))
    packed = rows.mapInArrow(lambda it: _filed(it, words, percent, parts, frequent), SCHEMA)
    met = packed.groupBy("part").applyInArrow(_meetings, "meeting long, set long, asks boolean")
    met.distinct().write.parquet(f"{place}/met")
    met = spark.read.parquet(f"{place}/met")

    def shingles_of(chosen: DataFrame) -> DataFrame:
        """``chosen`` (set and others) with the set's shingles x, from the one document that stands for it."""
        kept = [c for c in chosen.columns if c != "set"]

        def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (c for b in batches for c in chunks(b, size=TEXT_BYTES)):
                shingle, first = shingle_sets(batch, words)
                parts = [shingle[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
                columns = [*batch.select(["set", *kept]).columns, pa.array(parts, pa.binary())]
                yield pa.record_batch(columns, names=["set", *kept, "x"])

        target = new_run_dir(spark, "near_duplicates_chosen")
        chosen.join(holders, "set").write.parquet(target)
        found = rows.join(beside_texts(spark.read.parquet(target)), "doc").select("set", *kept, "text")
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.drop("text").schema.fields)
        return found.mapInArrow(contents, f"{schema}, x binary")

    # Each set is first compared with the one that it meets most often among the smallest of each
    # meeting, if the sketches promise a link.
    holders = sets_of.groupBy("set").agg(F.min("doc").alias("doc"))
    sketch = sets_of.groupBy("set").agg(F.first("sketch").alias("x"))
    heads = met.groupBy("meeting").agg(F.min(F.when(~F.col("asks"), F.col("set"))).alias("head"))
    most = met.join(heads, "meeting").where("set <> head").groupBy("set", "head").count()
    most = most.groupBy("set").agg(F.max_by("head", F.struct("count", "head")).alias("head"))
    seen = most.join(sketch, "set").join(sketch.toDF("head", "y"), "head").select("set", "head", "x", "y")
    seen.mapInArrow(_promising, "set long, head long").write.parquet(f"{place}/promising")
    promising = spark.read.parquet(f"{place}/promising")
    leading = shingles_of(promising.select(F.col("head").alias("set")).distinct()).toDF("head", "y")
    pairs = shingles_of(promising).join(leading, "head")
    pairs.mapInArrow(lambda it: _with_heads(it, percent), "a long, b long").write.parquet(f"{place}/links-0")
    classes = connected_components(spark.read.parquet(f"{place}/links-0"))

    # What met, is still apart and has sketches that allow a link.
    now = met.select(F.col("meeting").alias("group"), "set").distinct()
    now = now.join(classes.withColumnRenamed("node", "set"), "set", "left")
    _placed(now.withColumn("component", F.coalesce("component", "set"))).write.parquet(f"{place}/apart")
    apart = spark.read.parquet(f"{place}/apart")
    drawn = sets_of.groupBy("set").agg(F.max("size").alias("size"), F.first("sketch").alias("x"))
    tiled = _tiled(apart.join(drawn, "set"), "size", "x")
    # Every set comes once for each tile that it is in.
    spots = F.col("down") + F.when(F.col("component") != F.col("main"), F.col("across")).otherwise(0)
    tasks = 1 + (apart.agg(F.sum(spots)).first()[0] or 0) // PART_SKETCHES
    close = tiled.groupBy(F.pmod("tile", F.lit(tasks))).applyInArrow(lambda t: _close(t, percent), "a long, b long")
    close.distinct().write.parquet(f"{place}/close")
    groups = connected_components(spark.read.parquet(f"{place}/close")).toDF("set", "group")

    # Sizes of similar sets are at most one step apart; a set joins its own step and the one below.
    step = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / (percent - 1))))
    steps = F.array(*(F.struct("group", (step - i).alias("step")) for i in (0, 1)))
    member = groups.join(apart.select("set", "component").distinct(), "set").join(drawn.drop("x"), "set")
    member = shingles_of(_placed(member.select("set", "component", F.explode(steps).alias("group"))))
    tiled = _tiled(member, "x")
    tiled.groupBy("tile").applyInArrow(lambda t: _tile(t, percent), "a long, b long").write.parquet(f"{place}/links-1")
    links = spark.read.parquet(f"{place}/links-0", f"{place}/links-1")
    classes = connected_components(links).withColumnRenamed("node", "set")

    # Sets without a link are their own class; a class is named after its smallest document.
    whole = sets_of.where("set <> 0").join(classes, "set", "left")
    whole = whole.withColumn("class", F.coalesce("component", "set")).select("doc", "size", "class")
    names = whole.groupBy("class").agg(F.min("doc").alias("component"))
    linked = whole.join(names, "class").select("doc", F.col("size").alias("n_shingles"), "component")
    return linked.union(sets_of.where("set = 0").select("doc", "size", "doc"))
