"""Exact copies of texts, whatever their white space.

Two texts are equal when the same characters remain after ASCII white space is
deleted; the SHA-256 digest of what remains stands for them. Of equal texts the
longest original stays, then that with the smallest doc_id.

Few texts may make up a large part of a corpus, so the work is split. A
Misra-Gries summary of each part of the rows names the frequent digests. One
aggregation, which combines rows before they are sent, then finds their exact
counts and winners. These are at most FREQUENT rows and go to every task, which
settles frequent texts where they are read. All other digests are shuffled as
usual, and none of them holds more than 1 in 500 rows.

Defined results: a null text counts as empty, and empty texts are equal. Rows
without doc_id come after those with one. Of rows that agree in everything one
stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.shared import stored

#: Digests that are settled without a shuffle, and counters of each summary.
#: A summary is off by less than 1 row in 2,000, so no digest above 1 in 500 rows is missed.
FREQUENT, TRACKED = 1000, 8192
#: Parts of the rows with a summary of their own. What is frequent among all rows is so in one part at least.
PARTS = 64

#: The least of equal texts in this order stays.
ORDER = "struct(-n_chars as shorter, doc_id is null as unnamed, doc_id, row_key)"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space, in lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


def _keyed(docs: DataFrame, *carried: Column) -> DataFrame:
    """Digest, order and carried columns of each row, stored so that a row keeps its ``row_key``."""
    size = F.coalesce(F.char_length("text"), F.lit(0))
    rows = docs.select("doc_id", size.alias("n_chars"), text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row_key"), *carried)
    return stored(rows, "text-digests")


def frequent_winners(keyed: DataFrame) -> DataFrame:
    """``digest``, ``group_size`` and ``first`` (the row that stays) of the frequent digests, at most FREQUENT rows."""
    parts = keyed.groupBy(F.spark_partition_id() % PARTS).agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {TRACKED})").alias("top"))
    named = parts.select(F.inline("top")).groupBy(F.col("item").alias("digest")).agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "digest").limit(FREQUENT).drop("n")
    rows = keyed.join(F.broadcast(named), "digest")
    return stored(rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(F.expr(ORDER)).alias("first")).where("group_size > 1"), "frequent-digests")


def label_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): doc_id, keep_id (the doc_id that stays),
    group_size, kept and text_sha256."""
    keyed = _keyed(docs)
    winners = frequent_winners(keyed)
    frequent = keyed.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest").orderBy(F.expr(ORDER)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = keyed.join(F.broadcast(winners), "digest", "left_anti")
    others = others.withColumns({"group_size": F.count("*").over(group), "first": F.first(F.expr(ORDER)).over(group)})
    return frequent.unionByName(others).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row_key") == F.col("first.row_key")).alias("kept"), F.col("digest").alias("text_sha256"))


def remove_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any other columns) with one row of each group of equal texts."""
    keyed = _keyed(docs, F.struct("*").alias("row"))
    winners = frequent_winners(keyed.drop("row"))
    frequent = keyed.join(F.broadcast(winners), "digest").where(F.col("row_key") == F.col("first.row_key"))
    others = keyed.join(F.broadcast(winners), "digest", "left_anti")
    others = others.withColumn("place", F.row_number().over(Window.partitionBy("digest").orderBy(F.expr(ORDER)))).where("place = 1")
    return frequent.select("row.*").unionByName(others.select("row.*"))
