import random

import numpy as np

from vidpulse.llm import topk_search

SCHEMA = "vec_id long, embedding array<float>, score int, rank string"


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "INDEX_ROWS", 700)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 9)
    random.seed(7)
    centres = np.random.default_rng(7).normal(size=(5, 24))
    rows = [(i, (centres[i % 5] + np.random.default_rng(i).normal(size=24) * 0.3).tolist())
            for i in range(1500)]
    rows += [(2000 + i, [0.5] * 24) for i in range(60)]  # ties
    odd = [(3000, None), (3100, [None] * 24), (3200, [float("nan")] * 24), (3300, [float("inf")] * 24),
           (3400, [0.25, -3.0])]
    vectors = topk_search.scaled_vectors(
        spark.createDataFrame([(*r, 0, "") for r in rows + odd], SCHEMA))
    found = topk_search.nearest(vectors.where("vec_id % 100 = 0"), vectors).collect()

    known = rows + odd[-1:]
    ids = np.array([i for i, _ in known])
    table = np.zeros((len(known), 24), np.int64)
    for place, (_, vector) in enumerate(known):
        table[place, :len(vector)] = np.floor(np.array(vector, np.float32).astype(float) * 1024)
    expected = []
    for place in np.flatnonzero(ids % 100 == 0):
        scores = table @ table[place]
        best = [j for j in np.lexsort((ids, -scores)) if j != place][:10]
        expected += [(ids[place], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_few_vectors(spark):
    vectors = topk_search.scaled_vectors(spark.createDataFrame(
        [(0, [1.0], 0, ""), (1, [2.0], 0, ""), (2, [2.0], 0, "")], SCHEMA))
    found = topk_search.nearest(vectors.where("vec_id = 0"), vectors)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2097152), (0, 2, 2, 2097152)]
    assert topk_search.nearest(vectors.limit(0), vectors).count() == 0
    assert topk_search.nearest(vectors, vectors.limit(0)).count() == 0


def test_repeated_rows(spark):
    rows = [(0, [1.0], 0, "")] * 3 + [(0, [-1.0], 0, "")] + [(i, [float(i)], 0, "") for i in (1, 2, 3, 3)]
    vectors = topk_search.scaled_vectors(spark.createDataFrame(rows, SCHEMA))
    found = topk_search.nearest(vectors.where("vec_id = 0"), vectors, 2).collect()
    unit = 1024 * 1024
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, -unit), (0, 1, 3, 3 * unit),
                                               (0, 2, 2, -2 * unit), (0, 2, 2, 2 * unit)]


def test_blocks_meet_in_every_partition(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "INDEX_ROWS", 20)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 3)
    vectors = topk_search.scaled_vectors(
        spark.createDataFrame([(i, [float(i)], 0, "") for i in range(1, 101)], SCHEMA))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = topk_search.nearest(vectors.where("vec_id % 10 = 0"), vectors, 2).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    unit = 1024 * 1024
    expected = [(i, rank, best, i * best * unit) for i in range(10, 101, 10)
                for rank, best in enumerate([b for b in (100, 99, 98) if b != i][:2], 1)]
    assert sorted(tuple(r) for r in found) == expected
