from pyspark.sql import functions as F

from vidpulse.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, target string"


def corpus(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 40)), f"s{i % 4}" if i % 9 else None, 0, "x")
            for i in range(400)]
    rows += [(1000, None, "s1", 0, "x"), (1001, "", "s1", 0, "x"), (1002, " \t\n", "s1", 0, "x"),
             (None, "a b c", "s2", 0, "x"), (1003, "only", "empty?", 0, "x")]
    return spark.createDataFrame(rows + rows[:3], SCHEMA)


def shared(sizes: list[int], weights: list[int], most: int = 3) -> list[float]:
    """Targets by handing out what full sources leave over, again and again."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    while left > 1e-9:
        free = [i for i, size in enumerate(sizes) if targets[i] < most * size - 1e-9]
        part = left / sum(weights[i] for i in free)
        left = 0.0
        for i in free:
            targets[i] += part * weights[i]
            left += max(0.0, targets[i] - most * sizes[i])
            targets[i] = min(targets[i], most * sizes[i])
    return targets


def test_mix_reaches_the_targets(spark):
    docs = corpus(spark)
    result = mixing.mixed_sizes(docs)
    rows = result.collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    by_source = {(r["source_size"], round(r["target"], 6)) for r in rows}
    sizes = (docs.groupBy("source").agg(F.sum(F.size(F.expr(
        "regexp_extract_all(coalesce(text, ''), '[^ \\\\t\\\\n]+', 0)"))).alias("n")).collect())
    order = sorted(sizes, key=lambda r: (r["source"] is None, r["source"]))
    expected = shared([r["n"] for r in order], [i % 3 + 1 for i in range(len(order))])
    assert by_source == {(r["n"], round(t, 6)) for r, t in zip(order, expected, strict=True)}
    for size, target in by_source:
        taken = sum(r["taken"] for r in rows if r["source_size"] == size)
        assert abs(taken - target) <= max(3, 0.01 * target)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_sizes(docs).collect()))


def test_mixed_documents_are_repeated(spark):
    docs = corpus(spark)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    taken = mixing.mixed_sizes(docs).agg(F.sum("copies")).first()[0]
    assert mixed.count() == taken


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mixed_sizes(docs).count() == 0
    assert mixing.mix_documents(docs).count() == 0
