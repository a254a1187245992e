import numpy as np

from vidpulse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, negative int"


def expected_negatives(rows, is_anchor):
    """All negatives, by scoring every anchor with every row; ``rows`` are id, vector, label."""
    width = max(len(v) for _, v, _ in rows)
    table = np.zeros((len(rows), width), np.int64)
    for place, (_, vector, _) in enumerate(rows):
        table[place, :len(vector)] = np.floor(np.array(vector, np.float32).astype(float) * 256)
    result = []
    for place, (anchor, _, label) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        ranked = sorted((-int(s), r[0], r[2]) for s, r in zip(table @ table[place], rows, strict=True)
                        if r[0] != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            result += [(anchor, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(fits[:3], 1)]
    return sorted(result)


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 11)
    monkeypatch.setattr(hard_negatives, "VECTOR_ROWS", 170)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + rng.normal(size=12) * 0.8).tolist(), int(rng.integers(3)))
            for i in range(900)]
    rows += [(1000 + i, [0.0] * 12, i % 3) for i in range(60)]  # all their scores are 0
    rows += [(2000 + i, centres[0].tolist(), i % 3) for i in range(60)]  # ties
    rows += [(3000, [0.5, -1.0], 1), (3050, [], 2)]
    odd = [(4000, None, 1), (4050, [None] * 12, 1), (4100, [float("nan")] * 12, 1),
           (4150, [float("-inf")] * 12, 1), (4200, [1.0] * 12, None), (None, [1.0] * 12, 1)]
    table = spark.createDataFrame([(*r, "", 0) for r in rows + odd + rows[:100]], SCHEMA)
    vectors = hard_negatives.scaled_vectors(table)
    found = hard_negatives.mine(vectors.where("vec_id % 25 = 0"), vectors).collect()
    expected = expected_negatives(rows, lambda vec_id: vec_id % 25 == 0)
    assert len(expected) > 300 and any(r[4] == 0 for r in expected)
    assert sorted(tuple(r) for r in found) == expected


def test_few_rows(spark):
    # Of the rows with vec_id 2, the one with the smaller label counts.
    rows = [(0, [1.0], 1), (1, [4.0], 1), (2, [3.0], 2), (2, [3.5], 3), (3, [-4.0], 1)]
    vectors = hard_negatives.scaled_vectors(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA))
    found = hard_negatives.mine(vectors.where("vec_id = 0"), vectors)
    unit = 256 * 256
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 4 * unit, 3 * unit)]
    assert hard_negatives.mine(vectors.limit(0), vectors).count() == 0
    assert hard_negatives.mine(vectors, vectors.limit(0)).count() == 0


def test_blocks_meet_in_every_partition(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 3)
    monkeypatch.setattr(hard_negatives, "VECTOR_ROWS", 20)
    rows = [(i, [float(i)], i % 3) for i in range(1, 101)]
    vectors = hard_negatives.scaled_vectors(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = hard_negatives.mine(vectors.where("vec_id % 10 = 0"), vectors).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = expected_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    assert len(expected) == 150 and sorted(tuple(r) for r in found) == expected
