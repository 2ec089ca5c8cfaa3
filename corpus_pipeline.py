"""From raw documents to sampled token sequences for training.

Five stages, each a function of a session, the documents left so far and the
folder of the other tables. ``run`` writes each stage's result as Parquet and
hands it to the next, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.decontamination import find_items
from meterline.llm.language_id import UNDETERMINED, language_of, learn_languages
from meterline.llm.line_quality import fit_quality, quality_of
from meterline.llm.near_duplicates import SMALL, near_duplicates
from meterline.llm.piece_lattice import Vocabulary
from meterline.llm.queries import GOOD_FROM, SAMPLES
from meterline.llm.segment_sampling import encode_samples
from meterline.llm.shared import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the line classifier, learned from ``labels``, finds bad.
    Empty texts go too. Without labels every other document stays."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(F.length(F.trim("text")) > 0).where(quality_of(F.col("text"), model) >= GOOD_FROM)


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without an identifiable language: those without any letter."""
    model = learn_languages(docs)
    if not model.langs:
        return docs
    return docs.where(language_of(F.col("text"), model)["lang"] != UNDETERMINED)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` of its own for every row, as a doc_id may be null or repeated.
    Stored, so that a row has the same key whenever it is read."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-rows")


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``row_key`` is not among ``keys``. Up to SMALL keys go to every task, so that no text moves."""
    keys = stored(keys, "dropped-keys")
    return rows.join(F.broadcast(keys) if keys.count() <= SMALL else keys, "row_key", "left_anti").drop("row_key")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that with the smallest doc_id, of each group of near-duplicates.
    Rows without doc_id come last; equal ids are told apart by their text."""
    rows = with_row_keys(docs)
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id", "kept"), "row-groups")
    repeated = groups.where(~F.col("kept")).select("component_id").distinct()
    members = groups.join(repeated, "component_id", "left_semi").select("row_key", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"), "row_key")
    ranked = stored(members.join(rows.select("row_key", order.alias("order")), "row_key"), "ranked-copies")
    first = ranked.groupBy("component_id").agg(F.min("order").alias("first")).select(F.col("first.row_key").alias("row_key"))
    return without(rows, ranked.select("row_key").join(first, "row_key", "left_anti"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Items of fewer than five words are common speech and prove nothing."""
    rows = with_row_keys(docs)
    found = find_items(rows.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"), least_words=5)
    return without(rows, found.select(F.col("doc_id").alias("row_key")).distinct())


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of every document, one row for each."""
    return encode_samples(docs, Vocabulary.read(spark), SAMPLES)


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
