"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are cut into segments, and each segment is summed up by its mean and
deviation. By Cauchy-Schwarz the inner product of two segments of m numbers is
at most m times the product of their means plus m times that of their
deviations. The bound of all pairs of two blocks is thus one small matrix
product. Coarse segments go first, finer ones follow for what is left, and
exact scores are computed for candidates that may still enter a query's best k.

Vectors travel in blocks. Every block of queries meets every block of
candidates once, in as many tasks as there are groups of candidate blocks; each
task hands on at most k rows for a query.

Components are scaled and rounded down to whole numbers first, so scores are
exact integers. Ties go to the smaller vec_id. A query never finds rows of its
own vec_id, and only vectors of its own length. Rows whose vec_id or vector is
null, or whose vector holds a null, infinite or missing number, take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.shared import stored

#: Most vectors in a block of candidates and of queries.
BLOCK, QUERIES = 4096, 1024
#: Blocks of candidates in a group, where there are more groups than tasks at once.
GROUP = 16
#: Segments at each resolution.
LEVELS = (4, 16, 32)
#: Largest whole number up to which sums of doubles are exact.
EXACT = float(1 << 53)


def _blocks(scale: float, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            starts = lists.offsets.to_numpy()[:-1]
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.values.to_numpy(zero_copy_only=False).astype(np.float64)
            ids = batch.column(0).to_numpy()
            for width in np.unique(lengths):
                rows = np.flatnonzero(lengths == width)
                for at in range(0, len(rows), size):
                    own = rows[at:at + size]
                    vectors = np.floor(scale * flat[starts[own][:, None] + np.arange(width)])
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "ids": [ids[own].astype(np.int64).tobytes()], "vectors": [vectors.tobytes()]})

    return pack


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that products of two rows bound their inner product."""
    cuts = np.unique(np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int))
    size = np.diff(cuts)
    sums, squares = np.add.reduceat(x, cuts[:-1], axis=1), np.add.reduceat(x * x, cuts[:-1], axis=1)
    return np.hstack([sums / np.sqrt(size), np.sqrt(np.maximum(squares - sums**2 / size, 0))])


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    whole = lambda x: np.array([[int(v) for v in row] for row in x], object)  # beyond the reach of doubles
    return (whole(queries) @ whole(vectors).T).astype(np.int64)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: list[np.ndarray], k: int) -> None:
    """Merge a block of candidates into each query's best (rows of score and id, best first)."""
    least = np.array([b[k - 1, 0] if len(b) == k else -np.inf for b in best], float)
    left = np.arange(len(ids))
    open_pairs = np.ones((len(queries), len(ids)), bool)
    if vectors.shape[1]:
        for segments in LEVELS:
            bound = _statistics(queries, segments) @ _statistics(vectors[left], segments).T
            open_pairs = open_pairs[:, :len(left)] & (bound + np.abs(bound) * 1e-9 + 1e-6 >= least[:, None])
            some = open_pairs.any(axis=0)
            left, open_pairs = left[some], open_pairs[:, some]
    if not len(left):
        return
    scores = _exact(queries, vectors[left])
    for i in range(len(queries)):
        own = np.flatnonzero(open_pairs[i] & (scores[i] >= least[i]) & (ids[left] != query_ids[i]))
        if len(own) > 4 * k:  # only ties with the k-th best can matter below it
            own = own[scores[i, own] >= np.partition(scores[i, own], len(own) - k)[len(own) - k]]
        both = np.vstack([best[i], np.column_stack([scores[i, own], ids[left[own]]])])
        best[i] = both[np.lexsort((both[:, 1], -both[:, 0]))[:k]]


def top_k(rows: DataFrame, queries: str, k: int = 20, scale: float = 64.0) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best rows for every
    row of ``rows`` (``vec_id``, ``embedding``) for which the SQL condition ``queries`` holds."""
    valid = rows.where("vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    valid = valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    schema = "width int, ids binary, vectors binary"
    candidates = stored(valid.mapInArrow(_blocks(scale, BLOCK), schema), "candidate-blocks")
    groups = max(rows.sparkSession.sparkContext.defaultParallelism, candidates.count() // GROUP)
    candidates = candidates.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = stored(valid.where(queries).mapInArrow(_blocks(scale, QUERIES), schema), "query-blocks")
    spread = asked.select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, query_ids, asked, best = None, np.zeros(0, np.int64), np.zeros((0, 0)), []

        def found() -> Iterator[pa.RecordBatch]:
            if sum(map(len, best)):
                rows = np.vstack(best)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, list(map(len, best)))), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                width, own, vectors, ids, block = (column[row].as_py() for column in batch.columns)
                if own != name:
                    yield from found()
                    name, query_ids = own, np.frombuffer(own, np.int64)
                    asked = np.frombuffer(vectors).reshape(len(query_ids), width)
                    best = [np.zeros((0, 2), np.int64) for _ in query_ids]
                ids = np.frombuffer(ids, np.int64)
                best_of_block(asked, query_ids, np.frombuffer(block).reshape(len(ids), width), ids, best, k)
        yield from found()

    # The join hands on all blocks of a group for one block of queries, then for the next.
    pairs = spread.join(candidates, ["group", "width"]).select("width", "query_ids", "queries", "ids", "vectors")
    near = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
