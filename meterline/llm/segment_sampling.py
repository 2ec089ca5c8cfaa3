"""SentencePiece encoding with sampled segmentations, and decoding.

For each text the k segmentations with the largest Gumbel-perturbed
log-probabilities are drawn, which is sampling without replacement: all k
differ, and each next one follows the distribution without those before it.

The search is A* over the lattice. A region is the set of all segmentations
that follow a drawn one up to some piece and then differ from it; the largest
perturbed value in a region is drawn directly from its total probability, so
only the regions that win are ever opened. A text of n pieces costs k passes
over n, whatever the number of its segmentations.

The draws depend on the row's key alone, so every rerun emits the same pieces.
``log_inclusion`` is the log of the probability that a segmentation is among
those drawn, given the largest value left out; it weights estimates.
``restored`` tells whether decoding the pieces gives back the text.

Defined results: a null text has null samples; an empty text has one sample
without pieces. Texts with fewer than k segmentations emit all they have. Rows
with equal keys and texts get equal samples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.piece_lattice import BYTES_FROM, Lattice, Vocabulary
from meterline.llm.shared import mixed, uniform

#: A word with the spaces before it, or a run of line ends; pieces hold no line end.
WORD = re.compile(r" *[^ \n]+| +|\n+")
#: The same, but cut after letters as well, where a vocabulary has no piece that holds letters and then a sign.
LETTERS = r"[^\W\d_\u00b2\u00b3\u00b9]"
SHORT_WORD = re.compile(rf" *(?:{LETTERS}+|(?:(?!{LETTERS})[^ \n])*{LETTERS}+|[^ \n]+)| +|\n+")
#: Words that are sampled together; bounds memory.
TOGETHER = 1 << 16
#: Words whose lattices are kept between groups of texts.
KEPT = 60_000
#: Leaving a path after it has lost this much log-probability never wins: among
#: the earlier regions, which hold nearly everything, one always has a larger
#: value, as a random double is never so small as to make up for exp(-FAR).
FAR = 100.0
SAMPLE = pa.struct([("pieces", pa.list_(pa.int32())), ("log_probability", pa.float64()), ("log_inclusion", pa.float64()), ("restored", pa.bool_())])
RESULT = "array<struct<pieces:array<int>,log_probability:double,log_inclusion:double,restored:boolean>>"


class _Codes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = code = len(self)
        return code


class _Ways:
    """The lattices of the words met so far, with all that a draw needs.

    Words recur, so their lattices are kept from one group of texts to the
    next, until there are KEPT of them; later ones are made for one group only. Edge e of
    node n owns the numbers up to ``key[e]`` between n and n + 1; each node's
    likeliest edge comes first.
    """

    FIELDS = {"base": "node", "stop": "node", "first": "edge", "start": "node", "end": "node", "piece": "", "chance": "", "key": "node"}
    PLACE = {"base": "", "stop": "node", "first": "node", "start": "edge", "end": "edge", "piece": "edge", "chance": "edge", "key": "edge"}

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = _Codes()
        self.room: dict[str, np.ndarray] = {}
        self.kept = {"": 0, "node": 0, "edge": 0}  # words, nodes and edges that stay
        whole = all(SHORT_WORD.fullmatch(p) and len(SHORT_WORD.findall(p)) == 1 for p in vocabulary.pieces if p)
        self.pattern = SHORT_WORD if whole else WORD

    def codes(self, words: list[str]) -> np.ndarray:
        """The number of each word, after adding the lattices of new ones."""
        known = len(self.words)
        codes = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        new, self.words.new = self.words.new, []
        made = self._made(new) if new or not self.room else {}
        for name, values in made.items():
            start = self.kept[self.PLACE[name]]
            end = start + len(values)
            if len(self.room.get(name, ())) < end:
                room = np.empty(end + end // 4, values.dtype)
                room[:start] = self.room.get(name, room)[:start]
                self.room[name] = room
            np.add(values, values.dtype.type(self.kept[self.FIELDS[name]] if self.FIELDS[name] else 0), out=self.room[name][start:end])
            setattr(self, name, self.room[name][:end])
        if known < KEPT:
            self.kept = {"": len(self.words), "node": len(self.stop), "edge": len(self.end)}
        else:
            for word in new:
                del self.words[word]
        return codes

    def _made(self, words: list[str]) -> dict[str, np.ndarray]:
        lattice = Lattice(self.vocabulary, words)
        first, chance = lattice.first, lattice.chance
        heads = first[:-1][first[:-1] < first[1:]]
        likeliest = np.flatnonzero(chance == np.repeat(np.maximum.reduceat(chance, heads), np.diff(np.append(heads, len(chance)))))
        likeliest = likeliest[np.concatenate(([True], np.diff(lattice.start[likeliest]) > 0))]
        order = np.arange(len(chance))
        order[heads], order[likeliest] = likeliest, heads
        chance = np.minimum(chance[order], 1)
        total = np.cumsum(chance)
        key = lattice.start + np.minimum(total - np.repeat(total[heads] - chance[heads], np.diff(np.append(heads, len(chance)))), 1)
        last = np.append(heads[1:], len(chance)) - 1
        key[last] = lattice.start[last] + 1
        small = lambda x: x.astype(np.int32)
        return {"base": small(lattice.base), "stop": small(lattice.stop), "first": small(first), "start": small(lattice.start), "end": small(lattice.end[order]), "piece": small(lattice.piece[order]), "chance": chance, "key": key}

    def edge(self, node: np.ndarray, u: np.ndarray) -> np.ndarray:
        """The edge that owns number u of each node."""
        edge = self.first[node]
        other = np.flatnonzero(self.key[edge] < node + u)
        edge[other] = np.searchsorted(self.key, node[other] + u[other], side="left")
        return edge

    def draw(self, word: np.ndarray, counter: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges of one path through every word, and where each word's begin."""
        node = self.base[word]
        goal = self.stop[node]
        live = np.arange(len(node))
        steps: list[tuple[np.ndarray, np.ndarray]] = []
        count = np.zeros(len(node), np.int64)
        while len(live):
            edge = self.edge(node, uniform(seed, counter + len(steps)))
            steps.append((live, edge))
            count[live] += 1
            node = self.end[edge]
            on = np.flatnonzero(node < goal)
            live, node, goal, seed, counter = live[on], node[on], goal[on], seed[on], counter[on]
        at = np.concatenate(([0], np.cumsum(count)))
        path = np.empty(at[-1], np.int32)
        for step, (who, edge) in enumerate(steps):
            path[at[who] + step] = edge
        return path, at

    def finish(self, edge: int, random: np.random.Generator) -> list[int]:
        """The edge and a drawn way from it to its word's end."""
        path = [edge]
        while (node := int(self.end[path[-1]])) < self.stop[node]:
            path.append(int(np.searchsorted(self.key, node + random.random(), side="left")))
        return path


def _top(fresh: list[np.ndarray], edges_at: list[np.ndarray], ways: _Ways, k: int, random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
    """The k best perturbed paths of one text, with log-probability and log-inclusion."""
    paths: list[np.ndarray] = []
    regions: list[np.ndarray] = []  # of each path: how far the best path that leaves it at each step stays behind it
    taken: list[dict[int, list[int]]] = []  # of each path: the edges used up at a step
    logs: list[float] = []
    values: list[float] = []

    def add(path: np.ndarray, value: float, used: dict[int, list[int]], since: int) -> None:
        chance = ways.chance[path]
        log = np.log(chance)
        reach = np.cumsum(log)
        logs.append(float(reach[-1]))
        near = int(np.searchsorted(-reach, FAR)) + 1
        reach = reach[:near] - log[:near]
        rest = 1 - chance[:near]
        rest[rest < 1e-12] = 0
        for step, edges in used.items():
            if step < near:
                rest[step] = ways.chance[others(path[step], edges)].sum()
        best = random.standard_exponential(len(rest)) / (rest * np.exp(reach))
        best[:since] = np.inf  # those regions belong to the path it came from
        paths.append(path)
        regions.append(best)
        taken.append(used)
        values.append(value)

    def others(edge: int, used: list[int]) -> np.ndarray:
        node = ways.start[edge]
        return np.array([e for e in range(ways.first[node], ways.first[node + 1]) if e not in used], np.int64)

    add(fresh[0], -np.log(random.standard_exponential()), {}, 0)
    while True:
        tops = [-np.log(np.exp(-v) + r.min(initial=np.inf)) for v, r in zip(values, regions)]
        parent = int(np.argmax(tops))
        value = float(tops[parent])
        if len(paths) == k or value == -np.inf:
            break
        step = int(regions[parent].argmin())
        regions[parent][step] = np.inf
        old = paths[parent]
        used = taken[parent].get(step, [int(old[step])])
        choice = others(old[step], used)
        weight = np.cumsum(ways.chance[choice])
        edge = int(choice[min(np.searchsorted(weight, random.random() * weight[-1]), len(choice) - 1)])
        before = ways.end[old[:step]]
        word = np.count_nonzero(before == ways.stop[before])
        turn = len(paths)
        path = np.concatenate([old[:step], ways.finish(edge, random), fresh[turn][edges_at[turn][word + 1]:]]).astype(np.int32)
        add(path, value, {step: [*used, edge]}, step)
    out = []
    for path, log in zip(paths, logs):
        gap = log - value  # value: the largest perturbed value left out
        out.append((path, log, float(gap if gap < -30 else np.log(-np.expm1(-np.exp(min(gap, 50)))))))
    return out


def _piece_ids(path: np.ndarray, ways: _Ways) -> np.ndarray:
    ids = ways.piece[path]
    if (bare := np.flatnonzero(ids >= BYTES_FROM)).size:
        parts, at = [], 0
        for i in bare:
            parts += [ids[at:i], ways.vocabulary.bytes_of(int(ids[i]))]
            at = i + 1
        ids = np.concatenate([*parts, ids[at:]]).astype(np.int32)
    return ids


def _sample(texts: list[str], seeds: np.ndarray, k: int, ways: _Ways) -> list[list[tuple[np.ndarray, float, float]]]:
    words = [ways.pattern.findall(f" {t}") if t else [] for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    code = ways.codes(list(chain.from_iterable(words)))
    del words
    text = np.repeat(np.arange(len(texts)), sizes)
    counter = (np.arange(len(code)) - starts[text]) << 20
    drawn = [ways.draw(code, counter, mixed(seeds + np.uint64(turn))[text]) for turn in range(k)]
    out = []
    with np.errstate(divide="ignore"):
        for i in range(len(texts)):
            if not sizes[i]:
                out.append([(np.zeros(0, np.int32), 0.0, 0.0)])
                continue
            a, b = starts[i], starts[i + 1]
            fresh = [path[at[a]:at[b]] for path, at in drawn]
            edges_at = [at[a:b + 1] - at[a] for _, at in drawn]
            found = _top(fresh, edges_at, ways, k, np.random.Generator(np.random.SFC64(int(seeds[i]))))
            out.append([(_piece_ids(path, ways), log, inclusion) for path, log, inclusion in found])
    return out


def _groups(texts: list[str | None]) -> Iterator[range]:
    """Runs of texts of about TOGETHER words (taken as five characters each)."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > 5 * TOGETHER:
            yield range(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield range(first, len(texts))


def _samples(texts: list[str | None], seeds: np.ndarray, vocabulary: Vocabulary, k: int, ways: _Ways) -> pa.ListArray:
    """The samples of each text, in Spark's form."""
    own = [i for i, text in enumerate(texts) if text is not None]
    found = iter(_sample([texts[i] for i in own], seeds[own], k, ways) if own else [])
    pieces, logs, inclusions, restored, ends = [], [], [], [], [0]
    for text in texts:
        for ids, log, inclusion in next(found) if text is not None else []:
            pieces.append(ids)
            logs.append(log)
            inclusions.append(inclusion)
            restored.append(vocabulary.decode(ids) == text)
        ends.append(len(pieces))
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).astype(np.int32)
    flat = pa.array(np.concatenate(pieces) if pieces else np.zeros(0, np.int32), pa.int32())
    samples = pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(logs, pa.float64()), pa.array(inclusions, pa.float64()), pa.array(restored, pa.bool_())], fields=list(SAMPLE))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), samples, mask=pa.array([t is None for t in texts], pa.bool_()))


def sampled_segmentations(key: Column, text: Column, vocabulary: Vocabulary, k: int = 2) -> Column:
    """An array of at most k samples, in the order drawn."""
    @F.arrow_udf(RESULT)
    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        ways = _Ways(vocabulary)
        for keys, column in batches:
            texts, seeds = column.to_pylist(), keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for group in _groups(texts):
                yield _samples(texts[group.start:group.stop], seeds[group.start:group.stop], vocabulary, k, ways)

    return sample(F.xxhash64(key), text)


def decoded(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text that an array of piece ids stands for."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            flat, ends, known = lists.values.to_numpy(), lists.offsets.to_numpy(), lists.is_valid().to_numpy(zero_copy_only=False)
            yield pa.array([vocabulary.decode(flat[a:b]) if ok else None for a, b, ok in zip(ends[:-1], ends[1:], known)], pa.string())

    return decode(pieces)


def encode_samples(docs: DataFrame, vocabulary: Vocabulary, k: int = 2) -> DataFrame:
    """One row per document and sample: ``doc_id``, ``sample`` (from 1), the
    pieces and their log-probability and log-inclusion. A document without text
    keeps one row, with nulls in these."""
    found = docs.select("doc_id", sampled_segmentations(F.col("doc_id"), F.col("text"), vocabulary, k).alias("samples"))
    return found.select("doc_id", F.posexplode_outer("samples").alias("place", "s")).select("doc_id", (F.col("place") + 1).alias("sample"), "s.*")
