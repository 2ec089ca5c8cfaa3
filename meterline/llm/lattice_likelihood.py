"""Language-model scores of texts from a subword lattice.

A word's probability is the sum over all its segmentations into vocabulary
pieces, found by a forward recursion in log space; a text's is the product
over its words and one end mark. The vocabulary's own scores weight the
segmentations at first. The expected use of each piece over the distinct
training words then gives the piece probabilities of this corpus. A word met in
training has one segmentation more, an edge from its start to its end, whose
weight is its discounted count; the discounts are the weight of all the others.

Texts come in several languages, and words are drawn from one of them. So there
are word weights for each language of the training texts, and a text's
probability is the sum over languages. The language of a text to be scored is
not used.

For comparison every text also gets ``base_score``, which counts whole words.

Tokens are runs of characters other than ASCII white space, with A-Z in lower
case, and one end mark per text. Null and empty texts hold the end mark only.

Work is split by how often words occur. The most frequent words go to every
task as a table of fixed size; the rest meet their counts in a join, where no
single word is frequent enough to crowd a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.piece_lattice import BYTES_FROM, Lattice, Vocabulary
from meterline.llm.shared import lower_ascii, stored

#: ASCII white space, which separates tokens.
GAPS = r"[\x20\x09-\x0D]+"
#: Words in the table that every task holds.
FREQUENT = 1 << 16
#: Distinct words whose lattices are built together, and most characters of them.
TOGETHER, CHARS = 1 << 15, 1 << 19
#: Languages with word weights of their own; texts of all others share one set.
LANGUAGES = 12
#: Expected uses that the vocabulary's own scores are worth in learning.
PRIOR = 1000.0


def word_counts(docs: DataFrame, kinds: int) -> DataFrame:
    """How often each word occurs in all texts (``n``), in the training texts
    (``c``) and in those of each kind (``c0``, ``c1``, ...). ``kind`` is null for other texts."""
    words = docs.select("kind", F.explode(F.split(lower_ascii(F.col("text")), GAPS)).alias("word")).where("word <> ''")
    return words.groupBy("word").agg(F.count("*").alias("n"), F.count("kind").alias("c"), *(F.count_if(F.col("kind") == i).alias(f"c{i}") for i in range(kinds)))


def _batches(words: list[str]) -> Iterator[slice]:
    first = size = 0
    for i, word in enumerate(words):
        size += len(word)
        if size > CHARS or i - first >= TOGETHER:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    yield slice(first, len(words))


def learn_pieces(counts: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> np.ndarray:
    """Log-probability of every piece, by expectation maximization over all
    distinct training words. The driver gets one number for each piece."""
    scores = vocabulary.scores.copy()
    prior = np.exp(scores)
    prior[[i for i, p in enumerate(vocabulary.pieces) if p is None and i not in set(vocabulary.byte_ids.tolist())]] = 0
    prior *= PRIOR / prior.sum()
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], scores: np.ndarray = scores) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(scores))
            for batch in batches:
                words = [f" {w}" for w in batch.column(0).to_pylist()]
                for part in _batches(words):
                    if not words[part]:
                        continue
                    lattice = Lattice(vocabulary, words[part], scores)
                    use = lattice.expected()
                    plain = lattice.piece < BYTES_FROM
                    uses += np.bincount(lattice.piece[plain], use[plain], len(scores))
                    uses[vocabulary.byte_ids] += (use[~plain] * np.round(lattice.score[~plain] / scores[vocabulary.byte_ids].mean())).sum() / 256
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(uses)), pa.int32()), pa.array(uses)], ["piece", "uses"])

        sums = counts.where("c > 0").select("word").mapInArrow(expect, "piece int, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas()
        uses = prior.copy()
        uses[sums["piece"].to_numpy(int)] += sums["uses"].to_numpy(float)
        with np.errstate(divide="ignore"):
            scores = np.log(uses / uses.sum())
    return scores


def score_texts(docs: DataFrame, trains: str, vocabulary: Vocabulary) -> DataFrame:
    """Scores of all rows of ``docs`` (``doc_id``, ``text``, ``lang``), learned from those for which the SQL condition ``trains`` holds.

    Returns doc_id, trained, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score; both scores are log10 probabilities.
    """
    docs = docs.select("doc_id", "text", "lang", F.expr(trains).alias("trained"))
    rows = docs.where("trained").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    langs = [r["lang"] for r in rows if r["lang"] is not None]
    kinds = len(langs) + 1  # the last holds all other texts
    place = F.array_position(F.array(*map(F.lit, langs)), F.col("lang")) if langs else F.lit(0)
    kind = F.when(F.col("trained"), F.when(F.coalesce(place, F.lit(0)) > 0, place - 1).otherwise(kinds - 1))
    docs = docs.withColumn("kind", kind.cast("int"))
    texts = np.zeros(kinds)
    for row in docs.where("trained").groupBy("kind").count().collect():
        texts[row["kind"]] = row["count"]
    counts = stored(word_counts(docs, kinds), "word-counts")
    at = lambda c: F.count_if(F.col("c") == c)
    seen = counts.agg(F.count_if(F.col("c") > 0), at(1), at(2), *(F.sum(f"c{i}") for i in range(kinds)), *(F.count_if(F.col(f"c{i}") > 0) for i in range(kinds))).first()
    distinct, once, twice = seen[:3]
    total = np.array([x or 0 for x in seen[3:3 + kinds]]) + texts
    tokens = int(total.sum())
    below = tokens + 0.5 * (distinct + (tokens > 0) + 1)
    # The usual estimate of what a count promises too much; half where there are too few words to tell.
    discount = once / (once + 2 * twice) if once and twice else 0.5
    spared = (discount * np.array(seen[3 + kinds:]) + 1) / (total + 1)
    scores = learn_pieces(counts, vocabulary)

    @F.arrow_udf("array<double>")
    def likelihood(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        """log10 probability of words in each kind of text."""
        for column, *counted in batches:
            words = [f" {w}" for w in column.to_pylist()]
            found = np.concatenate([*(Lattice(vocabulary, words[part], scores).likelihood() for part in _batches(words) if words[part]), []])
            count = np.column_stack([c.to_numpy(zero_copy_only=False) for c in counted])
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(count - discount, 0) / (total + 1))
            fit = np.logaddexp(whole, np.log(spared) + found[:, None]) / np.log(10)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * kinds, pa.int32()), pa.array(fit.ravel()))

    base = F.log10((F.col("c") + F.lit(0.5)) / F.lit(below))
    known = stored(counts.select("word", "n", "c", base.alias("base"), likelihood("word", *(f"c{i}" for i in range(kinds))).alias("fit")), "word-scores")
    top = known.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    place_of = dict(zip((w.encode() for w in top["word"]), range(len(top))))
    table = np.zeros((len(top) + 1, 2 + kinds))  # the last row is that of all other words
    if len(top):
        table[:-1] = np.column_stack([top["c"] > 0, top["base"], np.vstack(top["fit"])])
    names = ["known", "base", *(f"fit{i}" for i in range(kinds))]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's frequent words, and its other words."""
        other = len(table) - 1
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                words = [(t or "").encode().lower().split() for t in batch.column(1).to_pylist()]
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                flat = list(chain.from_iterable(words))
                code = np.fromiter((place_of.get(w, other) for w in flat), np.int64, len(flat))
                owner = np.repeat(np.arange(len(words)), sizes)
                sums = [pa.array(np.bincount(owner, column[code], len(words))) for column in table.T]
                rare = np.flatnonzero(code == other)
                ends = np.concatenate(([0], np.cumsum(np.bincount(owner[rare], minlength=len(words)))))
                rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array([flat[i] for i in rare.tolist()], pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes + 1), *sums, rest], names=["doc_id", "trained", "n_tokens", *names, "rest"])

    key = docs.schema["doc_id"].dataType.simpleString()
    sums = docs.select("doc_id", "text", "trained").mapInArrow(add_up, f"doc_id {key}, trained boolean, n_tokens long, {', '.join(f'{x} double' for x in names)}, rest array<string>")
    sums = stored(sums.withColumn("row", F.monotonically_increasing_id()), "text-sums")  # the row numbers stay as written
    rest = sums.select("row", F.explode("rest").alias("word")).join(known.select("word", "c", "base", "fit"), "word")
    parts = [(F.col("c") > 0).cast("double"), F.col("base"), *(F.col("fit")[i] for i in range(kinds))]
    rest = rest.groupBy("row").agg(*(F.sum(part).alias(f"more_{x}") for x, part in zip(names, parts)))
    whole = lambda x: F.col(x) + F.coalesce(F.col(f"more_{x}"), F.lit(0.0))
    # Of each kind: how common it is, and its end mark.
    edge = np.log10((texts + 0.5) / (texts + 0.5).sum()) + np.log10((texts + 0.5) / (total + 1))
    fits = F.array(*(whole(f"fit{i}") + float(edge[i]) for i in range(kinds)))
    best = F.array_max(fits)
    return sums.drop("rest").join(rest, "row", "left").select(
        "doc_id", "trained", "n_tokens",
        (whole("known").cast("long") + int(tokens > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (whole("base") + float(np.log10((texts.sum() + 0.5) / below))).alias("base_score"),
        (best + F.log10(F.aggregate(fits, F.lit(0.0), lambda acc, x: acc + F.pow(F.lit(10.0), x - best)))).alias("score"))
