"""Exact top-k by inner product with sorted lists and no random access.

Each shard keeps, for every dimension, its vectors sorted by that component. A query reads
all lists from their best end in step. What a vector has shown so far, with the worst and
the best that its unread components can add, bounds its score from below and above. Reading
stops when no other vector can reach the k-th best lower bound; the scores of those that
remain are then completed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm import vectors

SCALE = 1024
FIRST_DEPTH = 64


def build_lists(ids: np.ndarray, matrix: np.ndarray) -> vectors.Arrays:
    """Whole-number vectors and their row order by each component, smallest first."""
    whole = np.floor(SCALE * matrix).astype(np.int64)
    order = np.argsort(whole, axis=0, kind="stable").T.astype(np.int32)
    return {"ids": ids, "matrix": whole, "order": order, "lists": np.take_along_axis(whole.T, order.astype(np.int64), 1)}


def scan_lists(shard: vectors.Arrays, weights: np.ndarray, k: int) -> np.ndarray:
    """Rows of a shard that may be among the k best for one query; never misses one."""
    used = np.flatnonzero(weights)
    rows = len(shard["ids"])
    if rows <= k or not len(used):
        return np.arange(rows)
    weights = weights[used].astype(float)
    down = weights > 0
    order = np.where(down[:, None], shard["order"][used, ::-1], shard["order"][used])
    gains = np.where(down[:, None], shard["lists"][used, ::-1], shard["lists"][used]) * weights[:, None]
    worst = gains[:, -1]
    seen = np.zeros((rows, len(used)))
    total = np.zeros(rows)
    start, depth = 0, min(FIRST_DEPTH, rows)
    while True:
        read = order[:, start:depth]
        total += np.bincount(read.ravel(), gains[:, start:depth].ravel(), rows)
        seen[read.ravel(), np.repeat(np.arange(len(used)), depth - start)] = 1
        lower = total + worst.sum() - seen @ worst
        upper = total + gains[:, depth - 1].sum() - seen @ gains[:, depth - 1]
        needed = np.partition(lower, rows - k)[rows - k]
        open_rows = np.flatnonzero(upper >= needed - 1e-9 * (1 + np.abs(needed)))
        if len(open_rows) <= k or depth == rows:
            return open_rows
        start, depth = depth, min(2 * depth, rows)


def best_of_shard(shard: vectors.Arrays, queries: vectors.Arrays, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    asked, found, scores = [], [], []
    for own, vector in zip(queries["ids"], np.floor(SCALE * queries["matrix"]).astype(np.int64)):
        rows = scan_lists(shard, vector, k + 1)  # one more, as the query itself may be among them
        rows = rows[shard["ids"][rows] != own]
        score = shard["matrix"][rows] @ vector
        order = np.lexsort((shard["ids"][rows], -score))[:k]
        asked.append(np.full(len(order), own))
        found.append(shard["ids"][rows][order])
        scores.append(score[order])
    return np.concatenate(asked), np.concatenate(found), np.concatenate(scores)


def highest(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query, exactly: query_id, rank, vec_id, score.

    Components count as floor(1024 * x). Both inputs need unique vec_id and embedding. A
    query's own id is no candidate. Null and empty vectors and those with null or non-finite
    components take no part; all-zero ones do. Vectors meet only vectors of their own
    dimension. Ties go to the smaller vec_id. Scores must fit 64 bits. Empty inputs give an
    empty result.
    """
    index = vectors.index_of(vectors.usable(rows, keep_zero=True), build_lists)
    asked = vectors.query_blocks(vectors.usable(queries, keep_zero=True))
    return vectors.search(index, asked, lambda shard, block: best_of_shard(shard, block, k), k, "long", F.desc("score"))
