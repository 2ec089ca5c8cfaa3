"""Lattices of a subword vocabulary: all the ways to cut words into its pieces.

A vocabulary is read from a SentencePiece model file. Its pieces never cross
from a word into the white space after it, so the lattice of a text is the
chain of the lattices of its words, and equal words share one lattice.

Characters that no piece covers are written as their UTF-8 bytes, each a piece
of its own; in a lattice they are one edge.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import sentencepiece
from pyspark.sql import SparkSession

#: Edge ids from here on stand for a code point written in two to four bytes.
BYTES_FROM = 1 << 24


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores of a unigram vocabulary are log-probabilities already. A merge
    vocabulary gives each piece the negative rank of its merge instead; rank r
    then stands for a probability in proportion to 1 / (r + 2.7)."""
    if scores.min() > -1000:
        return scores
    chance = 1 / (np.minimum(-scores, len(scores)) + 2.7)
    return np.log(chance / chance.sum())


@dataclass
class Vocabulary:
    """Pieces with a plain space for the word mark, and their log-probabilities."""

    pieces: list[str | None]
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """``path`` is a local file of the driver, or any path with a scheme that Spark can read."""
        path = path or default_vocabulary()
        if "://" in path:
            data = bytes(spark.read.format("binaryFile").load(path).first()["content"])
        else:
            with open(path, "rb") as file:
                data = file.read()
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        size = model.get_piece_size()
        plain = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)) for i in range(size)])
        scores = np.array([model.get_score(i) for i in range(size)])
        scores[plain] = _log_probabilities(scores[plain])
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        scores[byte_ids] = scores[plain].min()
        pieces = [model.id_to_piece(i).replace("▁", " ") if plain[i] else None for i in range(size)]
        return cls(pieces, scores, byte_ids)

    def __getstate__(self) -> dict:
        """Without the tree, which each process builds for itself."""
        return {k: v for k, v in self.__dict__.items() if k != "tree"}

    @cached_property
    def tree(self) -> PrefixTree:
        return PrefixTree(self.pieces)

    def bytes_of(self, edge: int) -> np.ndarray:
        return self.byte_ids[list(chr(edge - BYTES_FROM).encode("utf-8", "surrogatepass"))]

    @cached_property
    def written(self) -> list[bytes]:
        """The bytes that each piece stands for."""
        out = [(piece or "").encode() for piece in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that pieces stand for, without the space put before every text."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


class PrefixTree:
    """Finds every piece in a long text at once, one character of depth at a time.

    A step from a node by a character is a number, kept in a hash table with
    linear probing, so that a whole array of steps is looked up together.
    """

    def __init__(self, pieces: list[str | None]):
        nodes = {"": 0}
        steps: list[tuple[int, int]] = []
        for piece in filter(None, pieces):
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    steps.append((nodes[piece[:end - 1]], ord(piece[end - 1])))
        self.piece = np.full(len(nodes), -1, np.int32)
        for i, piece in enumerate(pieces):
            if piece is not None:
                self.piece[nodes[piece]] = i
        self.bits = np.uint64(64 - (4 * len(nodes)).bit_length())
        self.keys = np.full(1 << (64 - int(self.bits)), -1, np.int64)
        self.nodes = np.zeros(len(self.keys), np.int32)
        key = np.array([(node << 21) + code for node, code in steps], np.int64)
        left, slot = np.arange(len(key)), self._slot(key)
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = key[left[free]]
            won = self.keys[slot] == key[left]
            self.nodes[slot[won]] = left[won] + 1
            left, slot = left[~won], (slot[~won] + 1) % len(self.keys)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def _step(self, key: np.ndarray) -> np.ndarray:
        """The node each step leads to, or 0."""
        slot = self._slot(key)
        held = self.keys[slot]
        found = np.where(held == key, self.nodes[slot], 0)
        left = np.flatnonzero((held != key) & (held != -1))
        while len(left):
            slot[left] = (slot[left] + 1) % len(self.keys)
            held = self.keys[slot[left]]
            hit = held == key[left]
            found[left[hit]] = self.nodes[slot[left[hit]]]
            left = left[~hit & (held != -1)]
        return found

    def matches(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Start, end and piece of every occurrence of a piece, by length."""
        codes = np.append(codes, 0).astype(np.int64)
        at, node, depth = np.arange(len(codes) - 1), np.zeros(len(codes) - 1, np.int64), 0
        found = []
        while len(at):
            node = self._step((node << 21) + codes[at + depth])
            on = np.flatnonzero(node)
            at, node, depth = at[on], node[on].astype(np.int64), depth + 1
            piece = self.piece[node]
            whole = piece >= 0
            found.append((at[whole], at[whole] + depth, piece[whole].astype(np.int64)))
        return found


class Lattice:
    """The joined lattices of distinct words.

    Word k has the nodes ``base[k]`` to ``base[k] + len(word)``. Edges are
    sorted by their start node; those of node n are ``first[n]`` to ``first[n + 1]``.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str], scores: np.ndarray | None = None):
        scores = vocabulary.scores if scores is None else scores
        text = "\0".join([*words, ""])
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.base = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
        nodes = len(text)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        found = vocabulary.tree.matches(codes)
        # A character without a piece of its own gets an edge for its bytes.
        bare = np.ones(nodes, bool)
        bare[self.base + sizes] = False
        for start, _, _ in found[:1]:
            bare[start] = False
        bare = np.flatnonzero(bare)
        codes = codes[bare].astype(np.int64)
        length = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        found.append((bare, bare + 1, np.where(length == 1, vocabulary.byte_ids[np.minimum(codes, 255)], codes + BYTES_FROM)))
        count = sum(np.bincount(start, minlength=nodes) for start, _, _ in found)
        self.first = np.concatenate(([0], np.cumsum(count)))
        self.start = np.repeat(np.arange(nodes), count)
        self.end, self.piece = np.empty_like(self.start), np.empty_like(self.start)
        free = self.first[:-1].copy()
        for start, end, piece in found:  # a node has one edge of each length at most
            self.end[free[start]], self.piece[free[start]] = end, piece
            free[start] += 1
        plain = self.piece < BYTES_FROM
        self.score = np.where(plain, scores[np.where(plain, self.piece, 0)], 0)
        self.score[~plain] = scores[vocabulary.byte_ids].mean() * (2 + (self.piece[~plain] > BYTES_FROM + 0x7FF) + (self.piece[~plain] > BYTES_FROM + 0xFFFF))
        self.stop = np.repeat(self.base + sizes, sizes + 1)  # the last node of a node's word
        self.after = self._mass(self.end, self.start, self.stop[self.start] - self.start)

    def _mass(self, source: np.ndarray, target: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all paths between a node and its
        word's end, taking the edges of each target node in order of rank."""
        mass = np.zeros(len(self.first) - 1)
        order = np.argsort(target, kind="stable") if target is not self.start else np.arange(len(target))
        rank = rank[order].astype(np.uint16 if rank.max(initial=0) < 1 << 16 else np.int64)  # short numbers sort faster
        by_rank = np.argsort(rank, kind="stable")
        order, rank = order[by_rank], rank[by_rank]
        source, target, score = source[order], target[order], self.score[order]
        heads = np.flatnonzero(np.concatenate(([True], target[1:] != target[:-1]))) if len(order) else order
        turns = np.searchsorted(rank[heads], np.arange(1, int(rank[-1] if len(rank) else 0) + 2))
        bounds = np.append(heads, len(order))
        for a, b in zip(turns[:-1], turns[1:]):
            if a < b:
                edges = slice(bounds[a], bounds[b])
                mass[target[heads[a:b]]] = np.logaddexp.reduceat(score[edges] + mass[source[edges]], heads[a:b] - bounds[a])
        return mass

    @cached_property
    def before(self) -> np.ndarray:
        """Log of the summed probability of all paths from a word's start to each node."""
        begin = np.repeat(self.base, np.diff(np.append(self.base, len(self.stop))))
        return self._mass(self.start, self.end, self.end - begin[self.end])

    @cached_property
    def chance(self) -> np.ndarray:
        """Probability of each edge, given that a path has reached its start."""
        return np.exp(self.score + self.after[self.end] - self.after[self.start])

    def likelihood(self) -> np.ndarray:
        """Log-probability of each word over all its segmentations."""
        return self.after[self.base]

    def expected(self) -> np.ndarray:
        """Expected number of uses of each edge, given its word."""
        word = np.searchsorted(self.base, self.start, side="right") - 1
        return np.exp(self.before[self.start] + self.score + self.after[self.end] - self.after[self.base[word]])
