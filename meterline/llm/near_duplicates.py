"""Groups of near-duplicate texts.

A text's set holds the hashes of its distinct word shingles. Two texts are
linked when 100 * intersection >= percent * union of their full sets; a group is
everything that links reach, and is named by its smallest doc_id.

Candidates come from min-max hashing: under each of 64 permutations both the
smallest and the largest value of a set are kept, so 64 hash passes give 128
values. They fill 25 bands of 5, and texts that agree in a whole band share a
bucket. At a similarity of 0.8 a pair misses every bucket with a chance of
5 in 100,000, and less above.

No bucket is compared pair by pair. Texts with equal sets become one class
first. Each bucket then checks its members against one of them, and those outside
its largest group against a few of their own; linked members form groups.

What is left are members that are alike, but not alike enough: many edited copies
of one text, say. For these, a set is described by its edits against a pivot, the
shingles that most of the members hold. For edited copies, that is the set of the
text they were made from, even if that text is not there. Two sets differ exactly
where their edits differ. So two sets close to the pivot are similar for certain,
and others are similar only if they share many edits: then the first edits of both,
in one order for all, have one in common. An equi-join on these finds all such pairs.
Edits are mostly a text's own, so it finds few others, and no pair of a bucket is lost.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text with fewer words than a shingle has is one shingle. Null texts and
texts without words have an empty set and stay alone. Rows without doc_id stay
alone, in a group without name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.shared import mixed, stored

PERMUTATIONS, BANDS, ROWS = 64, 25, 5
#: Of the 128 kept values, one byte each tells apart pairs that cannot be similar
#: enough: at a similarity of 0.8 fewer than 77 agree once in 10 ** 8 pairs.
LEAST_EQUAL = 77
#: Members outside a bucket's largest group that all others outside it are checked against.
CENTERS = 8
#: Members whose shingles choose the pivot of a group. It decides how many pairs are compared, never which are found.
VOTERS = 32
#: Ids up to which a list is sent to every task.
SMALL = 1_000_000

_random = np.random.Generator(np.random.PCG64(20240229))
FLIPS = _random.integers(0, 1 << 32, (PERMUTATIONS, 1), np.uint32)
FACTORS = _random.integers(0, 1 << 31, (PERMUTATIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
BYTE_CODES = _random.integers(0, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of BASE and of its inverse modulo 2 ** 64, as many as the longest text needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), 1 << 16)
            grow = lambda base: np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
            cls.up, cls.down = grow(np.uint64(BASE)), grow(np.uint64(pow(BASE, -1, 1 << 64)))
        return cls.up, cls.down


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles of ``size`` words."""
    data = np.frombuffer((text or "").encode().lower() + b" ", np.uint8)
    gap = GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edges = np.concatenate(([0], edges))
    first, end = edges[::2], edges[1::2]
    if not len(first):
        return np.zeros(0, np.uint64)
    up, down = _Powers.upto(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up[:len(data)], dtype=np.uint64)))
    words = mixed((sums[end] - sums[first]) * down[first])
    count = max(len(words) - size + 1, 1)
    whole = np.zeros(count, np.uint64)
    for k in range(min(size, len(words))):
        whole = mixed(whole * np.uint64(3) + words[k:k + count])
    return np.unique(whole)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation."""
    low, high = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1 << 14):
        values = (short[None, at:at + (1 << 14)] ^ FLIPS) * FACTORS
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    return np.concatenate((low, high))


def _features(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.random.Generator(np.random.PCG64(7)).permutation(2 * PERMUTATIONS)[:BANDS * ROWS]
        for batch in batches:
            counts, names, values = [], [], np.zeros((batch.num_rows, 2 * PERMUTATIONS), np.uint32)
            for i, text in enumerate(batch.column(1).to_pylist()):
                shingles = shingle_set(text, size)
                values[i] = signature(shingles)
                counts.append(len(shingles))
                names.append(np.array([shingles.sum(dtype=np.uint64), mixed(shingles ^ np.uint64(BASE)).sum(dtype=np.uint64)]).tobytes())
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(counts), 1))
            for k in range(ROWS):
                bands = mixed(bands * np.uint64(5) + values[:, order[k * BANDS:(k + 1) * BANDS]])
            sketches = [row.tobytes() for row in (values >> np.uint32(12)).astype(np.uint8)]
            offsets = pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(names, pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel())), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_name", "bands", "sketch"])

    return describe


def _sets(text: str, size: int) -> Column:
    """A text column's shingle sets, eight bytes for each hash."""
    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text, size).tobytes() for text in texts.to_pylist()], pa.binary())

    return sets(text)


def _majority(sets: str) -> Column:
    """The shingles that more than half of a group's sets hold."""
    @F.arrow_udf("binary")
    def majority(sets: pa.Array) -> bytes:
        values, counts = np.unique(np.frombuffer(b"".join(sets.to_pylist()), np.uint64), return_counts=True)
        return values[2 * counts > len(sets)].tobytes()

    return majority(sets)


def _edits(text: str, pivot: str) -> Column:
    """The shingles that only one of a set and its pivot has, the set's own first."""
    @F.arrow_udf("array<bigint>")
    def compare(sets: pa.Array, pivots: pa.Array) -> pa.Array:
        edits = [np.zeros(0, np.uint64)]
        for x, p in zip(sets, pivots):
            x, p = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, p))
            edits.append(np.concatenate((x[~np.isin(x, p, assume_unique=True)], p[~np.isin(p, x, assume_unique=True)])))
        offsets = np.cumsum([len(e) for e in edits]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(edits).view(np.int64)))

    return compare(text, pivot)


def _similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets overlap by ``percent`` or more."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = np.empty(len(left), bool)
        for i, (x, y) in enumerate(zip(left.to_pylist(), right.to_pylist())):
            both = np.frombuffer(x + y, np.uint64)
            merged = np.sort(both, kind="stable")
            common = np.count_nonzero(merged[1:] == merged[:-1])
            out[i] = 100 * common >= percent * (len(both) - common)
        return pa.array(out)

    return similar(a, b)


def groups_of(links: DataFrame) -> DataFrame:
    """The smallest id that each id (``a``, ``b``) of ``links`` reaches, as ``id`` and ``leader``.

    Every id takes the smallest leader among its neighbours, then its leader's
    leader, until nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    leaders = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("leader")), "leaders")
    while True:
        near = both.join(leaders, both["b"] == leaders["id"]).groupBy("a").agg(F.min("leader").alias("near"))
        better = leaders.join(near, leaders["id"] == near["a"]).select("id", "leader", F.least("leader", "near").alias("next"))
        jump = leaders.select(F.col("id").alias("at"), F.col("leader").alias("jump"))
        moved = better.join(jump, better["next"] == jump["at"]).select("id", F.least("next", "jump").alias("leader"), F.col("leader").alias("old"))
        moved = stored(moved, "leaders")
        leaders = moved.select("id", "leader")
        if moved.where("leader <> old").isEmpty():
            return leaders


def _held(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= SMALL else ids


def _equal_values(a: str, b: str) -> Column:
    """How many bytes of two sketches agree."""
    @F.arrow_udf("int")
    def equal(left: pa.Array, right: pa.Array) -> pa.Array:
        read = lambda x: np.frombuffer(x.buffers()[2], np.uint8)[x.offset * 2 * PERMUTATIONS:][:len(x) * 2 * PERMUTATIONS].reshape(-1, 2 * PERMUTATIONS)
        return pa.array((read(left) == read(right)).sum(axis=1), pa.int32())

    return equal(a, b)


def links_by_edits(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Certain links, and the pairs to check for all others, between the ``members``
    (``pivot``, ``id``, ``leader``) of each pivot that have different leaders.
    ``sets`` holds the set of every id, as ``id`` and ``set_id``.

    Sets x and y with d differences are similar if (100 + percent) * d is at most
    (100 - percent) * (size of x + size of y), and d is the number of edits of both,
    less two for each common one. With a set's ``excess`` as (100 + percent) * edits less
    (100 - percent) * size, two sets are similar exactly if ``weight`` times their common
    edits is at least the sum of both excesses.
    """
    weight = 2 * (100 + percent)
    place = F.row_number().over(Window.partitionBy("pivot").orderBy(F.xxhash64("id"), "id"))
    voters = members.select("pivot", "id").withColumn("place", place).where(F.col("place") <= VOTERS)
    pivots = stored(voters.join(sets, "id").groupBy("pivot").agg(_majority("set_id").alias("set_pivot")), "pivots")
    compared = members.join(sets, "id").join(pivots, "pivot")
    edits = compared.select("pivot", "id", "leader", (F.octet_length("set_id") / 8).cast("long").alias("n"), _edits("set_id", "set_pivot").alias("edits"))
    edits = stored(edits.withColumn("excess", F.expr(f"{100 + percent} * size(edits) - {100 - percent} * n")).drop("n"), "edits")

    # All sets that are surely similar to the one closest to the pivot are one group with it; the others look for links.
    closest = edits.groupBy("pivot").agg(F.min(F.struct("excess", "id", "leader")).alias("closest"))
    closest = closest.select("pivot", F.col("closest.excess").alias("least"), F.col("closest.id").alias("center"), F.col("closest.leader").alias("home"))
    apart = stored(edits.join(closest, "pivot").where("leader <> home"), "apart")
    certain = apart.where("excess + least <= 0").select(F.col("center").alias("a"), F.col("id").alias("b"))
    seeking = apart.where("excess + least > 0")

    def first_edits(rows: DataFrame, other: str) -> DataFrame:
        """One row for each edit that may be the first one in common with a set of an excess of ``other`` or more,
        with the largest excess of such a set (``upto``)."""
        length = f"cast(greatest(0, least(size(edits), 1 + floor(size(edits) - (excess + {other}) / {weight}))) as int)"
        rows = rows.select("pivot", "id", "leader", "excess", F.size("edits").alias("n"), F.posexplode(F.expr(f"slice(edits, 1, {length})")).alias("at", "edit"))
        return rows.select("pivot", "edit", "id", "leader", "excess", F.expr(f"{weight} * (n - at) - excess").alias("upto"))

    every = edits.join(seeking.groupBy("pivot").agg(F.min("excess").alias("sought")), "pivot")
    left = first_edits(seeking, "least").withColumnsRenamed({c: f"x_{c}" for c in ("id", "leader", "excess", "upto")})
    found = left.join(first_edits(every, "sought"), ["pivot", "edit"]).where("leader <> x_leader and excess <= x_upto and x_excess <= upto")
    return certain, found.select(F.least("x_id", "id").alias("a"), F.greatest("x_id", "id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (``doc_id``, ``text``)."""
    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    features = stored(docs.mapInArrow(_features(size), f"doc_id {key}, n_shingles long, set_name binary, bands array<long>, sketch binary"), "features")
    full = features.where("n_shingles > 0 and doc_id is not null")
    classes = stored(full.groupBy("set_name", "n_shingles").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")

    spread = classes.select("id", F.explode("bands").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    shared = stored(shared, "buckets")
    members = stored(spread.join(shared, "bucket").select("bucket", "id", "first"), "members")
    ids = members.select("id").distinct()
    texts = docs.join(_held(ids.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi")
    sets = stored(texts.select("doc_id", _sets("text", size).alias("set")), "candidate-sets")
    sizes = classes.select("id", "n_shingles", "sketch")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("set").alias(f"set_{name}"))
    measure = lambda name: sizes.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (``a``, ``b``) that are similar enough on their full sets."""
        close = pairs.join(measure("a"), "a").join(measure("b"), "b")
        close = close.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        if percent >= 80:
            close = close.where(_equal_values("sketch_a", "sketch_b") >= LEAST_EQUAL)
        close = stored(close.select("a", "b"), "close-pairs")
        return close.join(side("b"), "b").join(side("a"), "a").where(_similar("set_a", "set_b", percent)).select("a", "b").distinct()

    def open_members(links: DataFrame) -> DataFrame:
        """Members of the buckets that still hold several groups, with the leader of their own and of the bucket's largest group (``main``)."""
        placed = members.join(groups_of(links), "id", "left").select("bucket", "id", F.coalesce("leader", "id").alias("leader"))
        placed = stored(placed, "placed")
        groups = placed.groupBy("bucket", "leader").agg(F.count("*").alias("n"))
        main = groups.groupBy("bucket").agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.max_by("leader", F.struct("n", "leader")).alias("main"))
        return stored(placed.join(main.where("groups > 1 and n > 2").select("bucket", "main"), "bucket"), "open-members")

    pairs = members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(linked(pairs), "links")
    outside = open_members(links).where("leader <> main")
    # Large groups among those outside are found by checking all of them against a few, the same in all buckets.
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("id"), "id"))
    centers = outside.withColumn("place", place).where(F.col("place") <= CENTERS).select("bucket", F.col("id").alias("center"))
    pairs = outside.join(centers, "bucket").where("id <> center").select(F.least("id", "center").alias("a"), F.greatest("id", "center").alias("b")).distinct()
    links = stored(links.union(linked(pairs)), "links")

    rest = stored(open_members(links).select(F.col("main").alias("pivot"), "id", "leader").distinct(), "rest")
    certain, pairs = links_by_edits(rest, side("id"), percent)
    leaders = groups_of(links.union(certain).union(linked(pairs)))

    named = classes.select("set_name", "n_shingles", "id").join(leaders, "id", "left").select("set_name", "n_shingles", F.coalesce("leader", "id").alias("leader"))
    named = stored(named, "names")
    out = features.select("doc_id", "n_shingles", "set_name").join(named, ["set_name", "n_shingles"], "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("leader", "doc_id"))
    return out.select("doc_id", "n_shingles", group.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
