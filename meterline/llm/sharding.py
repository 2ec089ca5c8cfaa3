"""A reproducible shuffle of rows into shards of equal size.

Rows are numbered 0 to n - 1, and a keyed Feistel network permutes those
numbers: the place of a row follows from its number, n and the seed alone,
without sorting the whole table. The place modulo the shard count is the shard;
the quotient is the slot in it. Row counts of shards differ by one at most, and
slots have no gaps. Rows go to their shards with all their columns.

The network works on a rectangle of numbers that is barely larger than n. A
place beyond n - 1 is permuted again until it falls inside (cycle walking).

Row numbers come from 4,096 hash buckets: each row's rank in its bucket plus
the rows of earlier buckets. They do not depend on how a table is partitioned.

Defined results: a null text is placed like an empty one and stays null. Equal
rows get places of their own; which of them gets which is immaterial.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.shared import stored

BUCKETS = 4096
#: Rounds of the network.
ROUNDS = 6
#: Most walks; after 64 the chance to be still outside is below n to the power -32.
WALKS = 64
#: Most rows of a file.
FILE_ROWS = 1_000_000
CHANGED = "the rows to shard changed between two reads"


def permuted(number: str, n: int, seed: int = 0) -> Column:
    """The place (0 to n - 1) of each number 0 to n - 1, a column name."""
    a = max(math.isqrt(max(n - 1, 0)) + 1, 1)
    b = max(-(-n // a), 1)
    network = f"""aggregate(sequence(1, {ROUNDS}), named_struct('l', x div {b}L, 'r', x % {b}L), (s, i) -> if(i % 2 = 1,
        named_struct('l', pmod(s.l + pmod(xxhash64(s.r, i, {seed}L), {a}L), {a}L), 'r', s.r),
        named_struct('l', s.l, 'r', pmod(s.r + pmod(xxhash64(s.l, i, {seed}L), {b}L), {b}L))), s -> s.l * {b}L + s.r)"""
    walks = min(a * b - n + 1, WALKS)  # no cycle has more places outside than there are
    return F.expr(f"""aggregate(sequence(1, {walks}), named_struct('x', {number}, 'moved', false),
        (w, k) -> if(w.moved and w.x < {n}L, w, named_struct('x', transform(array(w.x), x -> {network})[0], 'moved', true)),
        w -> if(w.x < {n}L, w.x, cast(raise_error('a row found no place') as bigint)))""")


def numbered(rows: DataFrame, *keys: str, ties: str) -> tuple[DataFrame, int]:
    """``rows`` with a column ``number`` from 0 on, and their count. ``ties`` orders rows that are equal in ``keys``.

    ``rows`` is read twice. If it differs between the reads, an error is raised.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)))
    counts = stored(rows.groupBy("bucket").count(), "bucket-sizes")
    starts = counts.select("bucket", "count", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("start"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(*keys, ties))
    joined = rows.withColumn("rank", rank).join(F.broadcast(starts), "bucket", "left")  # at most BUCKETS rows
    number = F.when(F.col("rank") <= F.col("count"), F.col("start") + F.col("rank") - 1).otherwise(F.raise_error(F.lit(CHANGED)).cast("long"))
    return joined.withColumn("number", number).drop("bucket", "count", "start", "rank"), counts.agg(F.sum("count")).first()[0] or 0


def _placed(docs: DataFrame, shards: int, seed: int) -> tuple[DataFrame, int]:
    docs = docs.drop("shard", "slot")
    text = F.coalesce("text", F.lit(""))
    comparable = [c for c in docs.columns if "map<" not in docs.schema[c].dataType.simpleString()]
    rows = docs.select(
        "doc_id", F.crc32(text.cast("binary")).alias("checksum"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.xxhash64(*comparable).alias("content"), F.struct(*docs.columns).alias("row"))
    placed, n = numbered(rows, "doc_id", "checksum", "size", ties="content")
    placed = placed.withColumn("place", permuted("number", n, seed))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot")), n


def assign_shards(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text`` and any others) with its shard and slot."""
    return _placed(docs, shards, seed)[0]


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 0) -> DataFrame:
    """Write ``docs`` to the new folder ``path``, a subfolder for each shard with its rows in the order of their slots.
    Returns the table written.

    A shard of more than FILE_ROWS rows is cut into several files, by slot.
    """
    placed, n = _placed(docs, shards, seed)
    most = max(-(-n // shards), 1)
    files = -(-most // FILE_ROWS)
    file = F.expr(f"cast(shard * {files} + slot * {files} div {most} as int)")
    dealt = placed.repartitionById(shards * files, file).sortWithinPartitions("shard", "slot")
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    written = docs.sparkSession.read.schema(placed.schema).parquet(path)
    if written.count() != n:
        raise ValueError(CHANGED)
    return written
