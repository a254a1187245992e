from vidpulse.llm import linking


def test_two_nodes_alone_in_a_bucket_meet_once(spark, monkeypatch):
    kept = []
    write = linking.materialize
    monkeypatch.setattr(linking, "materialize", lambda table: kept.append(write(table)) or kept[-1])
    buckets = spark.createDataFrame([(1, 1), (1, 2), (2, 3), (2, 4), (2, 5)], "bucket long, node long")
    groups = linking.bucket_groups(buckets, lambda pairs: pairs.where("u = 4 and v = 5"))
    assert sorted(tuple(row) for row in groups.select("node", "component").collect()) == [(4, 4), (5, 4)]
    compared_again = next(table for table in kept if "main" in table.columns)
    assert {row["bucket"] for row in compared_again.collect()} == {2}
