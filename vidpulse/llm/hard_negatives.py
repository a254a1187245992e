"""Find hard negatives: vectors of another label that score nearly as high as a positive.

For every anchor, its best vectors of the same label are its positives. A negative for a
positive has another label and a score in a window below the positive's.

Blocks of anchors meet blocks of vectors, and from each block only those vectors go on that
could be among the first overall: its best of the same label, and then, as all positives
are known, its first few within each window. These few pairs are dealt out by anchor and
sorted by falling score within each partition. A reader goes through them once: a positive
opens its window, and the negatives that follow fall into the windows that are open. So no
anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.operators.graph import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LOWEST, HIGHEST = 50, 95  # percent of the positive's score
ANCHOR_ROWS = 16_384  # anchors in one block
VECTOR_ROWS = 4_096  # vectors in one block
SCORED_AT_ONCE = 256  # anchors
EXACT = 1 << 53  # whole numbers up to this are exact as floats

RESULT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: each component x as floor(``scale`` * x).

    Rows without a vec_id, label or vector, or with a null, infinite or undefined component, are
    left out. Of rows that share a vec_id, the one with the smallest label, then vector, counts.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (vectors.dropna(subset=["vec_id", "label", "embedding"]).where(~bad)
            .groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
            .select("vec_id", "row.*"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    if (vectors.map(len) == width).all():
        return np.stack(vectors.to_list()).astype(np.int64)
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        matrix[row, :len(vector)] = vector
    return matrix


def _first(scores: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores; ties go to earlier ones."""
    if len(rows) > k:
        values = scores[rows]
        rows = rows[values >= np.partition(values, len(rows) - k)[len(rows) - k]]
    return rows[np.argsort(-scores[rows], kind="stable")[:k]]


Choice = Callable[[pd.Series, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _chosen_pairs(anchors: DataFrame, vectors: DataFrame, choose: Choice) -> DataFrame:
    """Scores each anchor with all vectors, in blocks, and keeps those ``choose`` names.

    ``choose`` gets an anchor's row, the scores, and the vectors' labels and ids in ascending order
    of id. Returns ``anchor_id``, ``vec_id`` and ``score``.
    """
    anchor_blocks = anchors.count() // ANCHOR_ROWS + 1
    vector_blocks = vectors.count() // VECTOR_ROWS + 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # New names for the columns, as anchors and vectors may come from one table.
        columns = [F.col(name).alias(name) for name in table.columns]
        # Both block numbers are ints on both sides: equal numbers of other types hash differently.
        place = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return table.select(*columns, place.alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)) \
            .groupBy("anchor_block", "vector_block")

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = {"anchor_id": [], "vec_id": [], "score": []}
        if len(asked) and len(block):
            block = block.sort_values("vec_id")
            ids, labels = block["vec_id"].to_numpy(np.int64), block["label"].to_numpy()
            width = max(asked["vector"].map(len).max(), block["vector"].map(len).max())
            left, right = _matrix(asked["vector"], width), _matrix(block["vector"], width).T
            if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width < EXACT:
                left, right = left.astype(float), right.astype(float)  # far faster to multiply
            for start in range(0, len(asked), SCORED_AT_ONCE):
                scores = (left[start:start + SCORED_AT_ONCE] @ right).astype(np.int64)
                for (_, anchor), own in zip(asked.iloc[start:start + SCORED_AT_ONCE].iterrows(),
                                            scores, strict=True):
                    rows = choose(anchor, own, labels, ids)
                    found["anchor_id"].append(np.full(len(rows), anchor["vec_id"]))
                    found["vec_id"].append(ids[rows])
                    found["score"].append(own[rows])
        return pd.DataFrame({name: np.concatenate([np.zeros(0, np.int64), *parts])
                             for name, parts in found.items()})

    return (dealt(anchors, "anchor_block", anchor_blocks, "vector_block", vector_blocks)
            .cogroup(dealt(vectors, "vector_block", vector_blocks, "anchor_block", anchor_blocks))
            .applyInPandas(search, "anchor_id long, vec_id long, score long"))


def _in_window(negative: np.ndarray | int, positive: int) -> np.ndarray | bool:
    return (LOWEST * positive <= 100 * negative) & (100 * negative <= HIGHEST * positive)


def _read_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Negatives of each positive, from pairs sorted by anchor and falling score."""
    current, windows = None, []
    for batch in batches:
        found = []
        for anchor, score, negative, vec_id in zip(
                *(batch[name].tolist() for name in ("anchor_id", "score", "negative", "vec_id")),
                strict=True):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([vec_id, score, 0])
                continue
            for window in windows:
                positive_id, positive_score, taken = window
                if taken < NEGATIVES and _in_window(score, positive_score):
                    window[2] += 1
                    found.append((anchor, positive_id, taken + 1, vec_id, positive_score, score))
        yield pd.DataFrame(found, columns=RESULT)


def mine(anchors: DataFrame, vectors: DataFrame) -> DataFrame:
    """The first negatives for each anchor and each of its positives.

    Both tables have ``vec_id``, ``label`` and the integer array ``vector``, as ``scaled_vectors``
    returns them; a vector that is shorter than another counts as 0 there. Scores are inner
    products and must fit 64-bit integers; equal ones rank by smaller vec_id. An anchor's
    own vec_id is no positive of it. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id`` and both scores; positives without a negative have no row.
    """
    anchors, vectors = materialize(anchors), materialize(vectors)

    def same_label(anchor: pd.Series, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        return _first(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])),
                      POSITIVES)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = materialize(_chosen_pairs(anchors, vectors, same_label)
                            .withColumn("place", F.row_number().over(best))
                            .where(F.col("place") <= POSITIVES).drop("place"))

    def below_positives(anchor: pd.Series, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray):
        other = labels != anchor["label"]
        return np.unique(np.concatenate([
            _first(scores, np.flatnonzero(other & _in_window(scores, positive)), NEGATIVES)
            for positive in anchor["positive_scores"]]))

    with_positives = anchors.join(
        positives.groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_set("score").alias("positive_scores")), "vec_id")  # a few for each
    negatives = _chosen_pairs(with_positives, vectors, below_positives)
    pairs = positives.withColumn("negative", F.lit(False)).unionByName(
        negatives.withColumn("negative", F.lit(True)))
    # At equal scores, positives come first, so that their windows are open.
    return (pairs.repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
            .mapInPandas(_read_windows, "anchor_id long, positive_id long, rank int, "
                                        "negative_id long, positive_score long, negative_score long"))
