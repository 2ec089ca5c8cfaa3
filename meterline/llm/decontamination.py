"""Find benchmark items inside documents.

An item counts as contained when at least ``share`` of its distinct five-word
shingles occur in the document. Items are short and documents may be long, so
their Jaccard similarity says little; the search estimates containment instead.
Under a random hash, the item's shingle with the smallest value lies in a
document with a probability equal to the item's containment there.

Items are partitioned by size. Those with up to MINIMA shingles look up all of
them; larger ones look up the minima under MINIMA hashes, of which a document
that contains 0.8 of an item lacks all with a probability of 0.2 ** MINIMA. The
shingles of every document are matched with these by an equi-join. Each
document found is then verified on the full shingle sets.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. An item of fewer than five words is one shingle of all its words, and is
found wherever a document says these words in a row. Null texts and texts without
words contain nothing and are contained nowhere. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import lower_ascii, stored

#: Words in a shingle.
SIZE = 5
MINIMA = 16
#: Rows of a lookup table up to which every task may hold it.
SMALL = 2_000_000


def shingle_hashes(text: str, sizes: list[int], whole: bool = False) -> Column:
    """The hash of each run of words of a text column, for each number of words in
    ``sizes``, repeats included. With ``whole``, a text that is shorter than all of
    them has one: that of all its words."""
    def runs(words: Column) -> Column:
        found = []
        for size in sizes:
            at = F.sequence(F.lit(0), F.size(words) - size)
            found.append(F.when(F.size(words) >= size, F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))).otherwise(F.array()))
        if whole:
            for size in range(1, min(sizes)):
                found.append(F.when(F.size(words) == size, F.array(F.xxhash64(*(F.get(words, F.lit(k)) for k in range(size))))).otherwise(F.array()))
        return F.concat(*found) if len(found) > 1 else found[0]

    words = F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.transform(F.array(words), runs)[0]  # one element, so that the text is split once


def _held(table: DataFrame) -> DataFrame:
    """``table``, sent to every task if it has at most SMALL rows."""
    return F.broadcast(table) if table.count() <= SMALL else table


def find_items(docs: DataFrame, items: DataFrame, share: float = 0.8, least_words: int = 1) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` with the item's ``containment`` in the document,
    one row for each pair. Items of fewer than ``least_words`` words are left out."""
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    own = items.where(words >= least_words).select("item_id", F.least(words, F.lit(SIZE)).alias("words"), F.array_distinct(shingle_hashes("text", [SIZE], True)).alias("item"))
    own = stored(own.where("size(item) > 0").distinct(), "item-shingles")
    # Documents are cut into runs as long as the items' shingles; all but those of short items have SIZE words.
    sizes = sorted({SIZE} | {row["words"] for row in own.select("words").distinct().collect()})
    own = own.drop("words")
    single = own.where(F.size("item") <= MINIMA).select(F.explode("item").alias("shingle"), "item_id")
    each = own.where(F.size("item") > MINIMA).select("item_id", F.explode("item").alias("shingle")).select("item_id", "shingle", F.explode(F.sequence(F.lit(1), F.lit(MINIMA))).alias("turn"))
    minima = each.groupBy("item_id", "turn").agg(F.min_by("shingle", F.xxhash64("shingle", "turn")).alias("shingle")).select("shingle", "item_id")
    lookup = stored(single.union(minima).distinct(), "item-minima")

    spread = docs.select("doc_id", F.explode(shingle_hashes("text", sizes)).alias("shingle"))
    found = stored(spread.join(_held(lookup), "shingle").select("doc_id", "item_id").distinct(), "item-candidates")
    both = found.join(own, "item_id").withColumnRenamed("doc_id", "found_in")
    texts = docs.select("doc_id", "text").join(_held(found.select(F.col("doc_id").alias("id")).distinct()), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sets = texts.select("doc_id", F.array_distinct(shingle_hashes("text", sizes)).alias("doc"))
    checked = sets.join(both, F.col("doc_id").eqNullSafe(F.col("found_in")))
    part = F.size(F.array_intersect("item", "doc")) / F.size("item")
    return checked.select("doc_id", "item_id", part.alias("containment")).where(F.col("containment") >= share).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
