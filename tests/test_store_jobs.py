import pytest
from vidpulse.plans import topic_sql
from vidpulse.plans import topic_reports as tr

from tests.oracle import assert_same


def test_delimited_extract_on_utf8_rows(spark, medium):
    from pyspark.sql import functions as F
    from vidpulse.sources import tables
    valid_utf8 = tables.read_topic(spark, medium).where(
        F.is_valid_utf8("value") | F.col("value").isNull()) \
        .select("topic", "partition", "offset")
    df = tr.delimited_field_extract(spark, medium).join(
        valid_utf8.dropDuplicates(), ["topic", "partition", "offset"], "left_semi")
    reference = topic_sql.DELIMITED_SQL.replace(
        "FROM topic_messages)", "FROM topic_messages WHERE try(decode(value)) IS NOT NULL "
        "OR value IS NULL)")
    assert_same(df, reference, medium)


def test_sample_is_reproducible_and_near_one_percent(spark, medium):
    a = {tuple(r[:3]) for r in tr.sampled_message_audit(spark, medium, seed=5).collect()}
    b = {tuple(r[:3]) for r in tr.sampled_message_audit(spark, medium, seed=5).collect()}
    c = {tuple(r[:3]) for r in tr.sampled_message_audit(spark, medium, seed=6).collect()}
    n = tr.topic_replay(spark, medium).count()
    assert a == b and a != c
    assert abs(len(a) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5


def test_approx_distinct_within_bounds(spark, medium):
    from tests.oracle import duckdb_rows
    _, exact = duckdb_rows(topic_sql.DISTINCT_VIDEOS_SQL, medium)
    got = {r.arrival_date: r.videos for r in tr.approx_distinct_videos_per_day(spark, medium).collect()}
    assert set(got) == {r[0] for r in exact}
    for day, n in exact:
        tol = 1 if n <= 100 else 0.05 * n
        assert abs(got[day] - n) <= tol


def test_quantiles_are_values_near_rank(spark, medium):
    import math
    from tests.oracle import duckdb_rows
    _, rows = duckdb_rows(topic_sql.DAILY_COUNTERS_SQL, medium)
    by_day = {}
    for r in rows:
        if r[3] is not None:
            by_day.setdefault(r[1], []).append(r[3])
    for r in tr.approx_view_quantiles(spark, medium).collect():
        values = sorted(by_day[r.day])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            tol = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_within_bounds(spark, medium):
    from tests.oracle import duckdb_rows
    _, exact = duckdb_rows(topic_sql.DECODED_CTE + """
        SELECT video_id, count(*) FROM valid_msgs GROUP BY 1""", medium)
    n = sum(c for _, c in exact)
    got = {r.video_id: r.messages for r in tr.approx_heavy_hitters(spark, medium).collect()}
    counts = dict(exact)
    for vid, c in counts.items():
        if c >= 0.01 * n:
            assert vid in got
    for vid, est in got.items():
        assert counts[vid] >= 0.005 * n
        assert abs(est - counts[vid]) <= 0.001 * n
