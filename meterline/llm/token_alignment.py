"""How two tokenizers cut the same text.

Tokens are byte ranges. A byte-level vocabulary (A) and a SentencePiece
vocabulary (B) both cover a text with a leading space, so their ranges can be
compared. The ranges of both are sorted by start; where a start reaches the
largest end so far, both tokenizers have a boundary, and a new group begins.
Within a group, every A token is linked with every B token it overlaps.

Texts are encoded word by word where no token can reach across a space between
two words. Most words of a text are frequent ones, whose ids each task remembers.

Links are also counted over the whole corpus for each pair of ids: what a token
of one vocabulary corresponds to in the other. At most COMMON pairs can hold
more than one link in COMMON each; these are sent to every task. All rarer pairs
are joined by a shuffle, in which no pair can be hot.

Defined results: a text that is null or empty, or that the tokens of either
side do not restore byte for byte (such as one with the character U+2581), has
no tokens. Each input row gives one row, also when ids are null or repeated.
Texts are encoded whole, and special tokens' names in a text are plain text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterline.llm.shared import stored

#: Characters of text that are aligned together.
TOGETHER = 1 << 19
#: Most pairs of ids that are sent to every task.
COMMON = 250_000
#: Characters of words whose ids a task remembers before it forgets those not seen since the last time.
REMEMBERED = 2_500_000

#: A space where one word ends and the next begins.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

ALIGNED = "struct<n_a:long,n_b:long,n_groups:long,groups:string,pairs:array<struct<a:int,b:int,links:int>>>"


def default_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def byte_alphabet() -> dict[str, int]:
    """The printable character that a byte-level vocabulary writes for each byte:
    itself if it is a visible Latin-1 character, else the next free one from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


#: What can follow an id in print: another of its side, the other side, the next group, the end.
MARKS = (",", "|", ";", "")


class Vocabularies:
    """Both tokenizers, with the bytes that each id stands for. Ids of B follow those of A in ``sizes`` and ``printed``."""

    def __init__(self, a_file: bytes, b_file: bytes) -> None:
        self.a = Tokenizer.from_str(a_file.decode())
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        special = {i for i, token in self.a.get_added_tokens_decoder().items() if token.special}
        self.a_bytes = [b"" if i in special else bytes(map(alphabet.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_file)
        names = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        self.b_bytes = [bytes([int(name[1:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.sizes = np.array([len(w) for w in self.a_bytes + self.b_bytes], np.int64)
        ids = [*range(len(self.a_bytes)), *range(len(self.b_bytes))]
        self.printed = np.array([[f"{i}{mark}" for i in ids] for mark in MARKS], object)
        level, added = self.a.pre_tokenizer, self.a.get_added_tokens_decoder()
        self.by_word = (isinstance(level, ByteLevel) and level.use_regex and self.a.normalizer is None and len(special) == len(added)
                        and not any("▁" in name.lstrip("▁") for name in names))
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.older = self.known
        self.held = 0

    def learn(self, words: list[str]) -> None:
        """Add ``words`` to those known: the ids of A and B as 32-bit integers, None where either side does not restore the word."""
        spaced = [f" {word}" for word in words]
        wholes = list(map(str.encode, spaced))
        sides = []
        for ids, written in (
            ([e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)], self.a_bytes),
            (self.b.encode(words, num_threads=1), self.b_bytes),
        ):
            packed = array("i", chain.from_iterable(ids)).tobytes()
            ends = [0, *accumulate(map(len, ids))]
            same = [b"".join([written[i] for i in word]) == whole for word, whole in zip(ids, wholes)]
            sides.append([packed[4 * i:4 * j] if kept else None for i, j, kept in zip(ends, ends[1:], same)])
        self.known.update((word, None if a is None or b is None else (a, b)) for word, a, b in zip(words, *sides))

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Ids of A and B for each text, as 32-bit integers; none where either side does not restore it."""
        if self.held > REMEMBERED:
            self.known, self.older, self.held = {}, self.known, 0
        cut = [(BETWEEN_WORDS.split(t) if self.by_word else [t]) if t else [] for t in texts]
        new = [word for word in dict.fromkeys(chain.from_iterable(cut)) if word not in self.known]
        self.known.update((word, self.older[word]) for word in new if word in self.older)
        self.learn([word for word in new if word not in self.known])
        self.held += sum(map(len, new))
        a_ids, b_ids = [], []
        for words in cut:
            found = list(map(self.known.__getitem__, words))
            a, b = zip(*found) if found and None not in found else ((), ())
            a_ids.append(b"".join(a))
            b_ids.append(b"".join(b))
        return a_ids, b_ids


@lru_cache(maxsize=1)
def _loaded(a_file: bytes, b_file: bytes) -> Vocabularies:
    return Vocabularies(a_file, b_file)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two gapless covers of the same bytes, given the ends of their tokens.

    The first result is the group of each token, all of A before all of B; the
    others are the positions of the A and the B token of each link.
    """
    ends = np.concatenate((a_ends, b_ends))
    starts = np.concatenate((np.concatenate(([0], a_ends))[:-1], np.concatenate(([0], b_ends))[:-1]))
    side = np.arange(len(ends)) >= len(a_ends)
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    new = np.concatenate(([False], starts[order][1:] >= reached[:-1]))
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(new)
    first = np.searchsorted(b_ends, starts[:len(a_ends)], "right")
    count = np.searchsorted(starts[len(a_ends):], a_ends, "left") - first
    a_at = np.repeat(np.arange(len(a_ends)), count)
    b_at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    return group, a_at, b_at


def align_batch(texts: list[str | None], both: Vocabularies) -> pa.StructArray:
    """What ALIGNED names, for each text."""
    a_ids, b_ids = both.encode(texts)
    size_a, size_b = len(both.a_bytes), len(both.b_bytes)
    n_a, n_b = np.array([len(x) // 4 for x in a_ids], np.int64), np.array([len(x) // 4 for x in b_ids], np.int64)
    # All texts together are one text, as each ends where tokens of both sides end.
    ids = np.frombuffer(b"".join(chain(a_ids, b_ids)), np.int32).astype(np.int64)
    side = np.arange(len(ids)) >= n_a.sum()
    ids[side] += size_a
    text = np.repeat(np.tile(np.arange(len(texts)), 2), np.concatenate((n_a, n_b)))
    ends = both.sizes[ids]
    group, a_at, b_at = overlaps(np.cumsum(ends[~side]), np.cumsum(ends[side]))

    order = np.lexsort((side, group))
    changed = [np.diff(x[order], append=-1) != 0 for x in (text, group, side.astype(int))]
    mark = np.select(changed, [3, 2, 1], 0)
    printed = both.printed[mark, ids[order]].tolist()
    cuts = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
    groups = ["".join(printed[i:j]) for i, j in zip(cuts, cuts[1:])]
    n_groups = np.bincount(text[order][changed[1]], minlength=len(texts))

    keys, links = np.unique((text[~side][a_at] * size_a + ids[~side][a_at]) * size_b + ids[side][b_at] - size_a, return_counts=True)
    owner, keys = np.divmod(keys, size_a * size_b)
    pairs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (keys // size_b, keys % size_b, links)], ["a", "b", "links"])
    pairs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), pairs)
    return pa.StructArray.from_arrays([pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()), pairs], ["n_a", "n_b", "n_groups", "groups", "pairs"])


def align(docs: DataFrame, folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> DataFrame:
    """``docs`` with a struct ``aligned`` of n_a, n_b, n_groups, groups and pairs.

    ``groups`` writes the ids of each group like ``a1,a2|b1;a3|b2,b3``; ``pairs``
    holds each pair of ids once, with the number of its links in the text.
    The vocabulary files are read from ``folder`` on the driver.
    """
    files = []
    for name in (byte_level, pieces):
        with open(os.path.join(folder or default_folder(), name), "rb") as file:
            files.append(file.read())
    sent = docs.sparkSession.sparkContext.broadcast(tuple(files))

    @F.arrow_udf(ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        both = _loaded(*sent.value)
        for texts in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
            cuts = [0, *(1 + np.flatnonzero(np.diff(size // TOGETHER))).tolist(), len(texts)]
            for i, j in zip(cuts, cuts[1:]):
                yield align_batch(texts[i:j].to_pylist(), both)

    return docs.withColumn("aligned", aligned("text"))


def pair_counts(links: DataFrame) -> DataFrame:
    """``total`` links of each pair of ids, and whether it is the ``best`` of its B id (ties included)."""
    totals = stored(links.groupBy("a", "b").agg(F.sum("links").alias("total")), "pair-counts")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))  # at most one row for each id of B
    return totals.join(F.broadcast(most), "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))


def rate_links(texts: DataFrame) -> DataFrame:
    """``texts`` with n_links, n_best and count_sum in place of its column ``pairs``:
    its links, those whose pair is the best of its B id, and the sum of their pairs' totals."""
    others = [c for c in texts.columns if c != "pairs"]
    rows = stored(texts.select(F.monotonically_increasing_id().alias("row_key"), F.struct(*others).alias("row"), "pairs"), "aligned-texts")
    links = rows.select("row_key", F.inline("pairs"))
    counts = stored(pair_counts(links), "pair-ranks")
    all_links = counts.agg(F.sum("total")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("total") * COMMON > all_links))
    rare = counts.where(F.col("total") * COMMON <= all_links)
    rated = links.join(common, ["a", "b"]).unionByName(links.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    sums = rated.groupBy("row_key").agg(
        F.sum("links").alias("n_links"), F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("total")).alias("count_sum"))
    named = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return rows.select("row_key", "row").join(sums, "row_key", "left").select("row.*", *named)
