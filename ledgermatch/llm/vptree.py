"""Nearest neighbours by vantage-point trees, one tree per shard of vectors.

A node's vantage point splits the other vectors by their distance to it into an inner and
an outer half. By the triangle inequality a half can be skipped when its nearest possible
vector is farther than the k-th best so far. `factor` relaxes this: the possible distance
counts as that much larger. 1 never skips a true neighbour; larger factors skip more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm import vectors

FACTOR = 1.15
LEAF_ROWS = 128


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(queries[:, None, :] - points[None, :, :]).sum(axis=-1))


def build_tree(ids: np.ndarray, matrix: np.ndarray) -> vectors.Arrays:
    """Vectors in tree order and, per inner node, the largest inner and smallest outer distance.

    A node owns a range of rows: its vantage point, then the inner and the outer half. Halves
    are cut by rank, so equal vectors cannot unbalance the tree.
    """
    order, radii = np.arange(len(ids)), {}
    stack = [(0, len(ids))]
    while stack:
        low, high = stack.pop()
        if high - low <= LEAF_ROWS:
            continue
        rest = order[low + 1:high]
        far = distances(matrix[order[low]][None], matrix[rest])[0]
        ranked = np.argsort(far, kind="stable")
        order[low + 1:high] = rest[ranked]
        middle = (low + 1 + high) // 2
        radii[low, high] = far[ranked[middle - low - 2]], far[ranked[middle - low - 1]]
        stack += [(low + 1, middle), (middle, high)]
    return {"ids": ids[order], "matrix": matrix[order], "nodes": np.array(list(radii), np.int64).reshape(-1, 2), "radii": np.array(list(radii.values())).reshape(-1, 2)}


def search_tree(tree: vectors.Arrays, queries: vectors.Arrays, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, distance) of the k nearest of one tree, for a block of queries at once."""
    ids, points, wanted = tree["ids"], tree["matrix"], queries["matrix"]
    radii = {(a, b): tuple(r) for (a, b), r in zip(tree["nodes"].tolist(), tree["radii"].tolist())}
    best = np.full((len(wanted), k), np.inf)
    best_ids = np.full((len(wanted), k), np.iinfo(np.int64).max)

    def offer(active: np.ndarray, low: int, high: int) -> np.ndarray:
        found = distances(wanted[active], points[low:high])
        own = ids[None, low:high] == queries["ids"][active][:, None]
        near = np.concatenate([best[active], np.where(own, np.inf, found)], axis=1)
        near_ids = np.concatenate([best_ids[active], np.where(own, np.iinfo(np.int64).max, ids[None, low:high])], axis=1)
        order = np.lexsort((near_ids, near), axis=-1)[:, :k]
        best[active], best_ids[active] = np.take_along_axis(near, order, 1), np.take_along_axis(near_ids, order, 1)
        return found

    def visit(active: np.ndarray, low: int, high: int) -> None:
        if not len(active) or low >= high:
            return
        if (low, high) not in radii:
            offer(active, low, high)
            return
        inner, outer = radii[low, high]
        far = offer(active, low, low + 1)[:, 0]
        middle = (low + 1 + high) // 2
        inside = far <= (inner + outer) / 2
        visit(active[inside], low + 1, middle)
        visit(active[~inside], middle, high)
        slack = 1e-12 * (far + outer)  # rounding must not skip a neighbour at the very edge
        reach = best[active, -1]
        visit(active[inside & (factor * (outer - far - slack) <= reach)], middle, high)
        visit(active[~inside & (factor * (far - inner - slack) <= reach)], low + 1, middle)

    visit(np.arange(len(wanted)), 0, len(ids))
    real = best < np.inf
    return np.repeat(queries["ids"], real.sum(axis=1)), best_ids[real], best[real]


def nearest(rows: DataFrame, queries: DataFrame, k: int = 10, factor: float = FACTOR) -> DataFrame:
    """The k nearest vectors of each query by Euclidean distance: query_id, rank, vec_id, score.

    Both inputs need unique vec_id and embedding. A query's own id is no candidate. Null and
    all-zero vectors and those with null or non-finite components take no part; vectors meet
    only vectors of their own dimension. Ties go to the smaller vec_id; with fewer than k
    candidates all are returned. Empty inputs give an empty result.
    """
    index = vectors.index_of(vectors.usable(rows, keep_zero=False), build_tree)
    asked = vectors.query_blocks(vectors.usable(queries, keep_zero=False))
    return vectors.search(index, asked, lambda tree, block: search_tree(tree, block, k, factor), k, "double", F.col("score"))
