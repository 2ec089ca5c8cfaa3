"""Document quality from line labels.

A linear-chain conditional random field labels every line of a text good or
bad. A line is described by its own characters and words and by those of the
lines before and after it. Forward-backward gives each line's marginal
probability of being good; their mean, weighted by line length, is the
document's quality, which a logistic curve then maps to a probability of the
label. Every line of a text counts, however long the text is.

Labels exist for documents only, so in training each line carries its
document's label. The model is fitted on the driver on at most
``sample_per_label`` documents of each label, those with the smallest key hashes.

Defined results: null and empty texts have one empty line and get its score.
Without a labelled document there is no model, and every score is 0.5. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import mixed, stored

#: Own measures of a line; those from ``NEAR`` on are also taken from both neighbours.
MEASURES = ("log_length", "word_length", "digits", "capitals", "symbols", "symbols_per_word", "lone_symbols", "repeats", "distinct")
NEAR = 3
WIDTH = len(MEASURES) + 2 * (len(MEASURES) - NEAR) + 1

SPACE, DIGIT, UPPER, SYMBOL, NEWLINE = 1, 2, 4, 8, 16


def _kinds() -> np.ndarray:
    """What a code point below 0x250 is; sentence punctuation is no symbol."""
    table = np.zeros(0x250, np.uint8)
    for i in range(0x250):
        c = chr(i)
        table[i] = SPACE * c.isspace() + DIGIT * c.isdigit() + UPPER * c.isupper() + SYMBOL * (not c.isalnum() and not c.isspace() and c not in ".,;:'\"-()?¿¡") + NEWLINE * (c == "\n")
    return table


KINDS = _kinds()


def line_measures(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures and a length for each line."""
    codes = np.frombuffer(f"{text or ''}\n".encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KINDS[np.minimum(codes, 0x24F)]
    ends = np.flatnonzero(kinds & NEWLINE)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = (ends - starts).astype(np.float64)
    total = lambda flag: np.add.reduceat((kinds & flag) > 0, starts, dtype=np.int64)
    space = (kinds & SPACE) > 0
    begins = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    out = np.zeros((len(starts), len(MEASURES)))
    chars = np.maximum(size, 1)
    out[:, 0] = np.log1p(size)
    out[:, 2], out[:, 3], out[:, 4] = total(DIGIT) / chars, total(UPPER) / chars, total(SYMBOL) / chars
    if len(begins):
        sums = np.append(np.uint64(0), np.cumsum(np.where(space, np.uint64(0), mixed(codes))))
        stops = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
        word = (sums[stops] - sums[begins]) * np.uint64(31) + codes[begins]  # equal words have equal sums
        line = np.searchsorted(ends, begins)
        count = np.bincount(line, minlength=len(starts))
        words = np.maximum(count, 1)
        again = np.concatenate(([False], (word[1:] == word[:-1]) & (line[1:] == line[:-1])))
        alone = (stops - begins == 1) & ((kinds[begins] & SYMBOL) > 0)
        order = np.lexsort((word, line))
        new = np.concatenate(([True], (word[order][1:] != word[order][:-1]) | (line[order][1:] != line[order][:-1])))
        out[:, 1] = np.bincount(line, stops - begins, len(starts)) / words
        out[:, 5] = np.minimum(total(SYMBOL) / words, 5)
        out[:, 6] = np.bincount(line, alone, len(starts)) / words
        out[:, 7] = np.bincount(line, again, len(starts)) / words
        out[:, 8] = np.bincount(line[order], new, len(starts)) / words
    return out, size + 1


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """Own measures, those of the line before and after (zero beyond the ends), and a constant."""
    near = np.vstack([np.zeros((1, own.shape[1] - NEAR)), own[:, NEAR:], np.zeros((1, own.shape[1] - NEAR))])
    return np.hstack([own, near[:-2], near[2:], np.ones((len(own), 1))])


@dataclass
class LineModel:
    """Weights of the field. ``stay`` is the score of two neighbouring lines with equal labels."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: float
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, measures: np.ndarray) -> np.ndarray:
        return ((measures - self.mean) / self.scale).clip(-6, 6) @ self.weights


def marginals(evidence: list[np.ndarray], stay: float) -> tuple[list[np.ndarray], np.ndarray]:
    """Forward-backward over many texts at once: P(good) of each line, and of
    each text the expected number of neighbours with equal labels.

    With two labels, all that passes between lines is a log-odds.
    """
    sizes = np.array([len(e) for e in evidence])
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    at = np.concatenate(([0], np.cumsum(active)))
    x = np.empty(at[-1])
    for i, e in enumerate(evidence):
        x[at[:len(e)] + rank[i]] = e
    passed = lambda odds: np.logaddexp(stay + odds, 0) - np.logaddexp(odds, stay)
    ahead, behind = np.zeros_like(x), np.zeros_like(x)  # what reaches a line from before and from after
    equal = np.zeros(len(order))
    for t in range(1, len(active)):
        near = slice(at[t - 1], at[t - 1] + active[t])
        ahead[at[t]:at[t + 1]] = passed(ahead[near] + x[near])
    for t in range(len(active) - 2, -1, -1):
        n = active[t + 1]
        after = behind[at[t + 1]:at[t + 2]] + x[at[t + 1]:at[t + 2]]
        behind[at[t]:at[t] + n] = passed(after)
        before = ahead[at[t]:at[t] + n] + x[at[t]:at[t] + n]
        both = np.logaddexp(stay + before + after, stay)
        equal[:n] += np.exp(both - np.logaddexp(both, np.logaddexp(before, after)))
    good = 1 / (1 + np.exp(-(ahead + x + behind).clip(-50, 50)))
    return [good[at[:len(e)] + rank[i]] for i, e in enumerate(evidence)], equal[rank]


def _quality(good: np.ndarray, size: np.ndarray) -> float:
    return float((good * size).sum() / size.sum())


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def fit_lines(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 200) -> LineModel:
    """Maximize the likelihood of the line labels by Adam; then fit the logistic curve."""
    full = np.vstack([m for m, _ in docs])
    mean, scale = full.mean(axis=0), full.std(axis=0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    x = [((m - mean) / scale).clip(-6, 6) for m, _ in docs]
    flat, sizes = np.vstack(x), np.array([len(m) for m in x])
    cuts = np.cumsum(sizes)[:-1]
    truth = np.repeat(labels, sizes).astype(float)
    share = np.repeat(1 / sizes, sizes)  # each document counts alike
    w = np.zeros(flat.shape[1] + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        good, equal = marginals(np.split(flat @ w[:-1], cuts), w[-1])
        slope = np.append(flat.T @ ((truth - np.concatenate(good)) * share), ((sizes - 1 - equal) / sizes).sum()) / len(docs) - 1e-4 * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w[-1] = np.clip(w[-1], 0, 3)
    good, _ = marginals(np.split(flat @ w[:-1], cuts), w[-1])
    q = _logit(np.array([_quality(g, s) for g, (_, s) in zip(good, docs)]))
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps, held back by a weak prior at slope 1
        p = 1 / (1 + np.exp(-(a * q + b)))
        r, v = labels - p, p * (1 - p)
        grad = np.array([(r * q).sum() - (a - 1), r.sum() - b])
        hess = np.array([[(v * q * q).sum() + 1, (v * q).sum()], [(v * q).sum(), v.sum() + 1]])
        a, b = np.array([a, b]) + np.linalg.solve(hess, grad)
    return LineModel(mean, scale, w[:-1], float(w[-1]), float(a), float(b))


def sampled_labels(ids: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``doc_id`` and ``quality`` (1 good, 0 bad) of at most ``per_label`` labelled
    ids of each label, those with the smallest key hashes. No text takes part."""
    keyed = ids.join(labels.where("quality in (0, 1)"), "doc_id").select("doc_id", "quality", F.xxhash64("doc_id").alias("order"))
    taken = [keyed.where(F.col("quality") == k).orderBy("order", "doc_id").limit(per_label) for k in (0, 1)]
    return taken[0].unionByName(taken[1]).select("doc_id", "quality")


def fit_quality(docs: DataFrame, labels: DataFrame, sample_per_label: int = 3000) -> LineModel | None:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``:
    1 good, 0 bad; others are left out). None if no document has a label.
    The sample is chosen by id, and only the texts in it are read further."""
    @F.arrow_udf("array<float>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            own, size = line_measures(text)
            rows.append(np.hstack([with_neighbours(own), size[:, None]]).astype(np.float32).ravel())
        return pa.array(rows, pa.list_(pa.float32()))

    chosen = stored(sampled_labels(docs.select("doc_id"), labels, sample_per_label), "labelled-sample")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", measured("text").alias("m")).toPandas()
    if rows.empty:
        return None
    lines = [np.asarray(m, np.float64).reshape(-1, WIDTH + 1) for m in rows["m"]]
    return fit_lines([(m[:, :-1], m[:, -1]) for m in lines], rows["quality"].to_numpy(float))


def quality_of(text: Column, model: LineModel | None) -> Column:
    """Probability (0 to 1) that a text is good; 0.5 without a model."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out: list[np.ndarray] = []
            for at in range(0, len(texts), 500):
                read = [line_measures(t) for t in texts[at:at + 500].to_pylist()]
                if model is None:
                    out.append(np.full(len(read), 0.5))
                    continue
                good, _ = marginals([model.evidence(with_neighbours(m)) for m, _ in read], model.stay)
                q = _logit(np.array([_quality(g, s) for g, (_, s) in zip(good, read)]))
                out.append(1 / (1 + np.exp(-(model.slope * q + model.shift))))
            yield pa.array(np.concatenate(out) if out else [], pa.float64())

    return score(text)
