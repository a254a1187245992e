import pytest

from vidpulse.plans import topic_reports as tr
from vidpulse.plans import topic_sql as sql

from tests.oracle import assert_same

CASES = [
    ("topic_replay", tr.topic_replay, sql.TOPIC_REPLAY_SQL),
    ("first_snapshot_per_video", tr.first_snapshot_per_video, sql.FIRST_SNAPSHOT_SQL),
    ("latest_snapshot_per_video", tr.latest_snapshot_per_video, sql.LATEST_SNAPSHOT_SQL),
    ("daily_video_counters", tr.daily_video_counters, sql.DAILY_COUNTERS_SQL),
    ("daily_view_gain", tr.daily_view_gain, sql.DAILY_VIEW_GAIN_SQL),
    ("top_videos_per_day", tr.top_videos_per_day, sql.TOP_VIDEOS_SQL),
    ("engagement_rates", tr.engagement_rates, sql.ENGAGEMENT_SQL),
    ("new_videos_per_day", tr.new_videos_per_day, sql.NEW_VIDEOS_SQL),
    ("counter_overflow_report", tr.counter_overflow_report, sql.OVERFLOW_SQL),
    ("summary_statistics", tr.summary_statistics, sql.SUMMARY_SQL),
    ("late_message_report", tr.late_message_report, sql.LATE_SQL),
    ("title_changes", tr.title_changes, sql.TITLE_CHANGES_SQL),
    ("counter_regressions", tr.counter_regressions, sql.COUNTER_REGRESSIONS_SQL),
    ("reject_invalid_rows", tr.reject_invalid_rows, sql.REJECTS_SQL),
    ("reject_reason_counts", tr.reject_reason_counts, sql.REJECT_COUNTS_SQL),
    ("duplicate_message_report", tr.duplicate_message_report, sql.DUPLICATES_SQL),
    ("topic_partition_offsets", tr.topic_partition_offsets, sql.PARTITION_OFFSETS_SQL),
    ("message_schema_drift", tr.message_schema_drift, sql.SCHEMA_DRIFT_SQL),
    ("view_milestones", tr.view_milestones, sql.MILESTONES_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, medium, name, job, reference):
    n = assert_same(job(spark, medium), reference, medium)
    assert n > 0


def test_first_snapshot_on_odd_tables(spark):
    from tests.conftest import data_root
    odd = f"{data_root()}/odd"
    assert_same(tr.first_snapshot_per_video(spark, odd), sql.FIRST_SNAPSHOT_SQL, odd)
