"""Language identification of mixed-language text.

Each word is scored against every language by character trigrams learned from
labelled text. The scripts of its letters narrow the candidates first. Viterbi
then labels the whole word sequence, paying a penalty for each change of
language, so that single odd words do not break a span. A document's language
is the one whose spans hold most letters.

Defined results: null text and text without a letter give ``und`` with score 0
and no spans; marks alone, as in emoji, are no letters. Equal letter counts go
to the language that comes first in the alphabet. With no labelled text at all,
every document is ``und``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First and last code point of the letters of each script.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = [*SCRIPT_RANGES, "other"]
#: Hashed trigram counts are kept in this many cells per language.
CELLS = 1 << 16
UNDETERMINED = "und"
#: Most characters (or words) that are held as arrays at once; a longer text is read in parts.
PART = 1 << 20
#: Set in the letter table for combining marks, which belong to a word only beside a letter.
MARK = 0x80

RESULT = "struct<lang:string,score:double,spans:array<struct<lang:string,first_word:int,words:int>>>"
SPAN = pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())])


@cache
def _letter_table() -> np.ndarray:
    """Per code point: 0 for neither letter nor mark, else 1 + its script's index, for marks with MARK added."""
    table = np.zeros(0x110000, np.uint8)
    category = np.fromiter((ord(unicodedata.category(chr(i))[0]) for i in range(0x110000)), np.uint8, 0x110000)
    letters = (category == ord("L")) | (category == ord("M"))
    table[letters] = len(SCRIPTS)
    for k, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            table[first:last + 1][letters[first:last + 1]] = k + 1
    table[category == ord("M")] |= MARK
    return table


@dataclass
class Words:
    """The words of one text: trigram cells with the word each starts at, and per word its letters and scripts."""

    cells: np.ndarray
    starts: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about PART characters, cut after white space where there is any."""
    at = 0
    while len(text) - at > PART:
        cut = text.rfind(" ", at + PART // 2, at + PART) + 1 or at + PART
        yield text[at:cut]
        at = cut
    yield text[at:] if at else text


def read_words(text: str) -> Words | None:
    """Runs of letters and their marks, each as its trigrams including one cell of border on either side."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _letter_table()[codes]
    letter = kinds > 0
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    if not len(edge):
        return None
    first, end = edge[::2], edge[1::2]
    if kinds.max() >= MARK:
        spoken = np.logical_or.reduceat(letter & (kinds < MARK), first)
        letter[np.flatnonzero(letter)[~np.repeat(spoken, end - first)]] = False
        first, end, kinds = first[spoken], end[spoken], kinds & (MARK - 1)
        if not len(first):
            return None
    x = np.where(letter, codes, 32).astype(np.uint32)
    grams = (x[:-2] * np.uint32(0x9E3779B1)) ^ (x[1:-1] * np.uint32(0x85EBCA77)) ^ (x[2:] * np.uint32(0xC2B2AE3D))
    grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    own = grams[letter[1:-1]]  # the trigram around each letter
    sizes = end - first
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    scripts = np.bitwise_or.reduceat(np.uint32(1) << (kinds[letter] - 1).astype(np.uint32), starts)
    return Words(own, starts, sizes, scripts)


@dataclass
class LanguageModel:
    """Log-probabilities of trigram cells by language, and the scripts each language is written in."""

    langs: list[str]
    table: np.ndarray
    scripts: np.ndarray
    switch_penalty: float

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.add.reduceat(self.table[words.cells], words.starts, axis=0)
        fits = (words.scripts[:, None] & self.scripts[None, :]) != 0
        narrowed = fits.any(axis=1) & ~fits.all(axis=1)
        scores[narrowed] = np.where(fits[narrowed], scores[narrowed], scores[narrowed] - 1000)
        return scores


def best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The best language index of every word of every text. Texts advance
    together, longest first, one word position at a time."""
    sizes = np.array([len(s) for s in scores])
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")  # texts longer than t
    at = np.concatenate(([0], np.cumsum(active)))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    flat = np.empty((at[-1], scores[0].shape[1]), np.float32)
    for i, s in enumerate(scores):
        flat[at[:len(s)] + rank[i]] = s
    back = np.empty(flat.shape, np.uint8)
    stay = np.arange(flat.shape[1], dtype=np.uint8)
    value = None
    for t, n in enumerate(active):
        now = flat[at[t]:at[t + 1]]
        if t:
            value = value[:n]
            top = value.argmax(axis=1)
            moved = value[np.arange(n), top][:, None] - penalty
            change = moved > value
            back[at[t]:at[t + 1]] = np.where(change, top[:, None], stay)
            value = np.where(change, moved, value)
            now += value - value.max(axis=1, keepdims=True)
        value = now
    path = np.empty(at[-1], np.uint8)
    state = np.empty(len(order), np.uint8)
    for t in range(len(active) - 1, -1, -1):
        n, after = active[t], active[t + 1] if t + 1 < len(active) else 0
        if after:
            state[:after] = back[at[t + 1]:at[t + 2]][np.arange(after), state[:after]]
        state[after:n] = flat[at[t]:at[t + 1]][after:n].argmax(axis=1)
        path[at[t]:at[t + 1]] = state[:n]
    return [path[at[:len(s)] + rank[i]] for i, s in enumerate(scores)]


def _verdict(path: np.ndarray, letters: np.ndarray, langs: list[str]) -> dict:
    share = np.bincount(path, letters, len(langs))
    first = np.concatenate(([0], np.flatnonzero(path[1:] != path[:-1]) + 1))
    sizes = np.diff(np.append(first, len(path)))
    spans = [{"lang": langs[path[i]], "first_word": int(i), "words": int(n)} for i, n in zip(first, sizes)]
    return {"lang": langs[int(share.argmax())], "score": float(share.max() / share.sum()), "spans": spans}


def _label_batch(texts: list[str | None], model: LanguageModel) -> list[dict]:
    out = [{"lang": UNDETERMINED, "score": 0.0, "spans": []} for _ in texts]
    held: list[tuple[int, np.ndarray, np.ndarray]] = []
    words = 0

    def settle() -> None:
        for (i, _, letters), path in zip(held, best_paths([s for _, s, _ in held], model.switch_penalty)):
            out[i] = _verdict(path, letters, model.langs)
        held.clear()

    for i, text in enumerate(texts):
        read = [w for part in _parts(text or "") if (w := read_words(part))] if model.langs else []
        if read:
            held.append((i, np.concatenate([model.word_scores(w) for w in read]), np.concatenate([w.letters for w in read])))
            words += len(held[-1][1])
        if words > PART:
            settle()
            words = 0
    if held:
        settle()
    return out


def learn_languages(texts: DataFrame, switch_penalty: float = 8.0) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``. Every labelled row counts;
    the driver receives at most CELLS sums for each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        held: dict[str, list[np.ndarray]] = {}

        def settle(lang: str) -> None:
            sums[lang][:CELLS] += np.bincount(np.concatenate(held.pop(lang)), minlength=CELLS)

        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sums.setdefault(lang, np.zeros(CELLS + len(SCRIPTS), np.int64))
                for words in filter(None, map(read_words, _parts(text))):
                    own[CELLS:] += [np.count_nonzero(words.scripts & (1 << k)) for k in range(len(SCRIPTS))]
                    held.setdefault(lang, []).append(words.cells)
                    if len(held[lang]) >= 500 or len(words.cells) > PART // 2:
                        settle(lang)
        for lang in list(held):
            settle(lang)
        for lang, own in sums.items():
            cell = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cell), pa.string()), pa.array(cell, pa.int32()), pa.array(own[cell])], ["lang", "cell", "n"])

    labelled = texts.select("text", "lang").where("text is not null and lang is not null")
    sums = labelled.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    counts = np.zeros((CELLS + len(SCRIPTS), len(langs)))
    counts[sums["cell"].to_numpy(int), np.searchsorted(np.array(langs, object), sums["lang"].to_numpy(object))] = sums["n"]
    grams, written = counts[:CELLS] + 0.5, counts[CELLS:]
    # A language uses a script when at least one in a hundred of its words does.
    uses = written >= 0.01 * np.maximum(written.sum(axis=0), 1)
    bits = (uses * (1 << np.arange(len(SCRIPTS)))[:, None]).sum(axis=0).astype(np.uint32)
    return LanguageModel(langs, np.log(grams / grams.sum(axis=0)).astype(np.float32), bits, switch_penalty)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Language, score (its share of the letters, 0 to 1) and spans of a text column."""
    @F.arrow_udf(RESULT)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = _label_batch(texts.to_pylist(), model)
            yield pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(SPAN))]))

    return label(text)
