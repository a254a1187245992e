from collections import Counter

from pyspark.sql import functions as F

from vidpulse.functions import messages
from vidpulse.plans import crawl_sql, topic_sql
from vidpulse.plans import daily_refresh as dr

from tests.oracle import assert_same, duckdb_rows

PUBLISHED_SQL = crawl_sql.PLAYLIST_CHAIN_CTE + crawl_sql.VIDEO_DETAILS_CTE + """
SELECT run_id, playlist_id, page_no, position, video_id, title, views, comments, likes,
       timezone('UTC', observed_at) + INTERVAL 7 HOUR AS observed_at
FROM collected
"""


def test_published_messages_decode_to_the_snapshots(spark, medium, scratch):
    published = dr.publish_snapshot_messages(spark, medium, f"{scratch}/appended")
    decoded = messages.decode_messages(
        published.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                         F.lit(0).cast("bigint").alias("offset"),
                         F.current_timestamp().alias("timestamp")))
    keyed = published.select("run_id", "playlist_id", "page_no", "position",
                             F.col("key").cast("string").alias("k"), "value")
    both = keyed.join(decoded.select("value", "video_id", "title", "views", "comments", "likes",
                                     "observed_at", "valid").dropDuplicates(["value"]), "value")
    assert both.where("NOT valid OR k <> video_id").count() == 0
    assert_same(both.select("run_id", "playlist_id", "page_no", "position", "video_id", "title",
                            "views", "comments", "likes", "observed_at"), PUBLISHED_SQL, medium)
    appended = spark.read.parquet(f"{scratch}/appended")
    assert appended.count() == published.count()


def _expected_refresh(medium):
    _, existing = duckdb_rows(topic_sql.DECODED_CTE + """
        SELECT video_id, title, views, comments, likes, CAST(observed_at AS DATE)
        FROM valid_msgs
        QUALIFY row_number() OVER (PARTITION BY video_id
                                   ORDER BY arrived_at, "partition", "offset") = 1""", medium)
    _, new = duckdb_rows(crawl_sql.PLAYLIST_CHAIN_CTE + crawl_sql.VIDEO_DETAILS_CTE + """
        SELECT video_id, title, views, comments, likes,
               CAST(timezone('UTC', observed_at) + INTERVAL 7 HOUR AS DATE)
        FROM collected
        QUALIFY row_number() OVER (PARTITION BY video_id
                                   ORDER BY observed_at, run_id, playlist_id, page_no, position) = 1
        """, medium)
    _, stored = duckdb_rows("SELECT * FROM stored_videos", medium)
    table = {r[0]: tuple(r) for r in stored}
    for r in existing + new:
        table.setdefault(r[0], tuple(r))
    return Counter(table.values())


def test_daily_refresh_and_rerun(spark, medium, scratch):
    work = f"{scratch}/daily"
    first = Counter(tuple(r) for r in dr.daily_refresh(spark, medium, work=work).collect())
    assert first == _expected_refresh(medium)
    topic_before = spark.read.parquet(f"{work}/topic/appended").count()
    second = Counter(tuple(r) for r in dr.daily_refresh(spark, medium, work=work).collect())
    assert second == first
    assert spark.read.parquet(f"{work}/topic/appended").count() == 2 * topic_before


def test_appended_offsets_continue_each_partition_in_publish_order(spark, medium, scratch):
    from vidpulse.plans import crawl_reports
    from vidpulse.sources import tables
    existing = tables.read_topic(spark, medium)
    last = {r.partition: r.m for r in existing.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    collected = crawl_reports.collect_video_snapshots(spark, medium)
    with_obs = collected.select("run_id", "playlist_id", "page_no", "position", "observed_at")
    rows = dr.append_to_topic(spark, dr.snapshot_messages(collected), existing,
                              f"{scratch}/appended").join(
        with_obs, ["run_id", "playlist_id", "page_no", "position"]).collect()
    by_partition = {}
    for r in rows:
        by_partition.setdefault(r.partition, []).append(r)
    for p, rs in by_partition.items():
        rs.sort(key=lambda r: (r.observed_at, r.run_id, r.playlist_id, r.page_no, r.position))
        assert [r.offset for r in rs] == list(range(last[p] + 1, last[p] + 1 + len(rs)))
        assert all(a.timestamp <= b.timestamp for a, b in zip(rs, rs[1:]))
    max_ts = existing.agg(F.max("timestamp")).first()[0]
    assert min(r.timestamp for r in rows) > max_ts


def test_offsets_stay_distinct_when_range_bounds_vary(spark, medium, scratch):
    # One sampled row per partition makes every computation choose other bounds.
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        published = dr.publish_snapshot_messages(spark, medium, f"{scratch}/appended").count()
        appended = spark.read.parquet(f"{scratch}/appended")
        assert appended.count() == published
        assert appended.select("partition", "offset").distinct().count() == published
    finally:
        spark.conf.set(setting, before)
