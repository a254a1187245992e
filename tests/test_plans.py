"""Physical-plan properties the jobs rely on at scale."""

from vidpulse.plans import crawl_reports as cr
from vidpulse.plans import topic_reports as tr
from vidpulse.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark, medium):
    assert "WindowGroupLimit" in _plan(tr.top_videos_per_day(spark, medium))


def test_message_json_is_parsed_once(spark, medium):
    plan = _plan(tr.first_snapshot_per_video(spark, medium))
    assert plan.count("parseJson") == 1


def test_video_bodies_are_parsed_once(spark, medium):
    plan = _plan(cr.video_snapshots(spark, medium))
    assert plan.count("parseJson") == 1


def test_topic_scan_reads_only_needed_columns(spark, medium):
    plan = _plan(tr.topic_partition_offsets(spark, medium))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "value" not in scan and "key" not in scan


def test_no_python_in_the_decoding_plans(spark, medium):
    for df in (tr.topic_replay(spark, medium), cr.video_details_fetch(spark, medium),
               cr.playlist_pages_scan(spark, medium)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_first_snapshot_aggregates_before_the_shuffle(spark, medium):
    plan = _plan(tr.first_snapshot_per_video(spark, medium))
    assert "partial_min_by" in plan


def test_scans_are_spread_on_request(spark, medium):
    spark.conf.set(tables.SCAN_PARTITIONS, "6")
    try:
        assert tables.read_topic(spark, medium).rdd.getNumPartitions() == 6
    finally:
        spark.conf.unset(tables.SCAN_PARTITIONS)
