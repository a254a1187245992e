"""Exact search for the vectors with the largest inner product.

An impact-ordered index: for every component, the vectors are listed in segments of equal
quantised value. A query weighs each segment and adds them up from the highest impact
down. What is still to come bounds how much any vector can gain. Once that proves that
only a few vectors can be among the best, those are scored exactly and the rest are never
looked at again. Without such a proof all segments are read, so the result is exact in
any case.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.graph import materialize

SCALE = 1024
NEIGHBOURS = 10
LEVELS = 64
INDEX_ROWS = 8_192  # vectors in one block of the index
QUERY_ROWS = 4_096  # queries that go to a block at once
FEW = 256  # vectors left at which exact scoring is cheaper than another segment
CHUNK = 512  # segments between two looks at the bounds


class ImpactIndex:
    """Segments of one block of vectors, an integer matrix with a row for each."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        n, width = vectors.shape
        low = vectors.min(axis=0)
        self.step = (vectors.max(axis=0) - low) // LEVELS + 1
        levels = (vectors - low) // self.step
        self.floor = low[:, None] + self.step[:, None] * np.arange(LEVELS)
        # Rows of each component in order of level, and where each level begins.
        self.rows = np.argsort(levels, axis=0, kind="stable").T.astype(np.intp)
        sizes = np.stack([np.bincount(levels[:, j], minlength=LEVELS) for j in range(width)]) \
            if width else np.zeros((0, LEVELS), np.int64)
        self.ends = np.cumsum(sizes, axis=1)
        self.starts = self.ends - sizes

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that hold the ``k`` best, and few others if the bounds allow."""
        n, width = self.vectors.shape
        if n <= max(k, FEW) or not width:
            return np.arange(n)
        # The least a vector of a segment scores in its component, above the component's
        # least over all segments; a segment's vectors may exceed it by the slack.
        least = np.minimum(query[:, None] * self.floor,
                           query[:, None] * (self.floor + self.step[:, None] - 1))
        impact = least - least.min(axis=1, keepdims=True)
        impact[self.starts == self.ends] = 0
        slack = int((np.abs(query) * (self.step - 1)).sum())
        order = np.argsort(-impact, axis=None, kind="stable")
        order = order[:np.count_nonzero(impact)]
        parts, levels = np.unravel_index(order, impact.shape)
        values = impact[parts, levels]
        gained = np.zeros(n)  # whole numbers, exact below 2**53
        rest = impact.max(axis=1)
        for start in range(0, len(order), CHUNK):
            chunk = slice(start, start + CHUNK)
            spans = zip(parts[chunk], self.starts[parts[chunk], levels[chunk]],
                        self.ends[parts[chunk], levels[chunk]], strict=True)
            segments = [self.rows[j, a:b] for j, a, b in spans]
            weights = np.repeat(values[chunk].astype(float), [len(s) for s in segments])
            gained += np.bincount(np.concatenate(segments), weights, n)
            # Segments of a component come in falling order, so the next one bounds it.
            later, first = np.unique(parts[start + CHUNK:], return_index=True)
            rest[:] = 0
            rest[later] = values[start + CHUNK:][first]
            to_come = slack + int(rest.sum())
            worst = np.partition(gained, n - k)[n - k]
            possible = gained + to_come >= worst
            if np.count_nonzero(possible) <= FEW:
                break
        return np.flatnonzero(possible)

    def best(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple:
        """Ids and exact scores of the ``k`` best but for ``own``; ties to smaller ids."""
        rows = self.candidates(query, k + np.count_nonzero(ids == own))
        rows = rows[ids[rows] != own]
        scores = self.vectors[rows] @ query
        first = np.lexsort((ids[rows], -scores))[:k]
        return ids[rows[first]], scores[first]


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(1024 * x).

    Vectors that are null or hold a null, infinite or undefined component are left out.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & ~bad)
            .select("vec_id", F.transform(values, lambda x: F.floor(x * SCALE)).alias("vector")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        matrix[row, :len(vector)] = vector
    return matrix


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` best ``vectors`` of each query, or all if there are fewer.

    Both tables have ``vec_id`` and the integer array ``vector``, which counts as 0 where it
    is shorter than another. A query's own vec_id is no candidate of it. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by vec_id.
    Repeated rows of either table count once. Different vectors under one vec_id are separate
    queries, each with its own ranks, and separate candidates.

    Blocks of vectors meet blocks of queries in one group each, so that a group's size is
    bounded whatever the number of either; each block returns its own best.
    """
    queries, vectors = (materialize(table.select("vec_id", "vector").distinct())
                        for table in (queries, vectors))
    queries = queries.withColumn("query_key", F.xxhash64("vector"))
    query_blocks = queries.count() // QUERY_ROWS + 1
    index_blocks = vectors.count() // INDEX_ROWS + 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both block numbers are ints on both sides: equal numbers of other types hash differently.
        place = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return table.select("*", place.alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            width = max(asked["vector"].map(len).max(), block["vector"].map(len).max())
            index = ImpactIndex(_matrix(block["vector"], width))
            ids = block["vec_id"].to_numpy(np.int64)
            for query_id, key, query in zip(asked["vec_id"], asked["query_key"],
                                            _matrix(asked["vector"], width), strict=True):
                best, scores = index.best(query, ids, query_id, k)
                found.append(pd.DataFrame({"query_id": query_id, "query_key": key, "vec_id": best,
                                           "score": scores}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "query_key": [], "vec_id": [], "score": []}, dtype="int64")

    asked = dealt(queries, "asked", query_blocks, "block", index_blocks).groupBy("asked", "block")
    blocks = dealt(vectors, "block", index_blocks, "asked", query_blocks).groupBy("asked", "block")
    found = asked.cogroup(blocks).applyInPandas(
        search, "query_id long, query_key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
