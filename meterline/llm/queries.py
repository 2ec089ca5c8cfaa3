"""The training-data operators applied to whole tables of a folder.

Each function takes a session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.decontamination import find_items
from meterline.llm.exact_copies import label_copies
from meterline.llm.language_id import language_of, learn_languages
from meterline.llm.lattice_likelihood import score_texts
from meterline.llm.line_quality import fit_quality, quality_of
from meterline.llm.near_duplicates import near_duplicates
from meterline.llm.piece_lattice import Vocabulary
from meterline.llm.segment_sampling import encode_samples
from meterline.llm.shared import fold, shared_folder
from meterline.llm.sharding import write_shards
from meterline.llm.token_alignment import align, rate_links
from meterline.llm.vector_search import top_k
from meterline.llm.warc import read_archives, write_archives
from meterline.llm.url_rules import judge_urls, rule_table

#: Documents of this fold are held out of language and quality training.
HELD_OUT = 0
#: Site sections of two demonstration hosts: which languages to crawl.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
SHARDS = 40
#: Documents of this fold are held out of language-model training.
UNREAD = 1
#: Segmentations drawn of every document.
SAMPLES = 2
#: Quality scores from here on count as good.
GOOD_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language, score and language spans of every document, learned from the other folds."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs.where(fold(F.col("doc_id")) != HELD_OUT))
    found = docs.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents of the other folds."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").select("doc_id", "quality")
    model = fit_quality(docs.where(fold(F.col("doc_id")) != HELD_OUT), labels)
    scored = docs.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def sampled_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Two different segmentations of every document, and whether decoding each gives back the text."""
    vocabulary = Vocabulary.read(spark)
    return encode_samples(table(spark, folder, "documents"), vocabulary, SAMPLES).withColumn("n_pieces", F.size("pieces"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from the other folds."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs.select("doc_id", "text", "lang", fold(F.col("doc_id")).alias("fold")), f"fold <> {UNREAD}", Vocabulary.read(spark))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page."""
    return judge_urls(table(spark, folder, "pages"), rule_table(spark, URL_RULES))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to shards of equal row counts after a reproducible shuffle, and what each slot of those holds."""
    path = f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}"
    placed = write_shards(table(spark, folder, "documents"), path, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its shingles found."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 percent or more."""
    return near_duplicates(table(spark, folder, "documents"), size=4, percent=80)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, and what reading those gives back, in the order of the merged index."""
    path = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, folder, "pages"), path, crawled_at="2024-01-01T00:00:00Z")
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal text stays, whatever their white space."""
    return label_copies(table(spark, folder, "documents"))


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document."""
    texts = align(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "aligned.*")
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return rate_links(texts.withColumn("groups_sha256", digest).drop("groups"))
