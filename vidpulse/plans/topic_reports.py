"""Batch jobs over the retained topic. Each takes ``(spark, tables_dir)``.

Jobs whose answer is a first, last or largest value per group read the topic
without collapsing landed copies (a copy cannot change such an answer); jobs that
count messages collapse copies first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import messages
from vidpulse.operators import snapshots, topic_audit
from vidpulse.sources import tables
from vidpulse.schemas import DECODED_COLUMNS
from vidpulse.session import new_work_dir


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message of the retained topic, decoded, with a validity flag."""
    decoded = messages.distinct_messages(tables.decoded_topic(spark, tables_dir))
    return decoded.select(*DECODED_COLUMNS)


def first_snapshot_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's first valid snapshot in arrival order and the day it was seen."""
    return snapshots.first_snapshots(tables.valid_messages(spark, tables_dir, distinct=False))


def latest_snapshot_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each video's last valid snapshot in arrival order."""
    return snapshots.latest_snapshots(tables.valid_messages(spark, tables_dir, distinct=False))


def daily_video_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video and poller-local day: last counters and title, and snapshot count."""
    return snapshots.daily_counters(tables.valid_messages(spark, tables_dir))


def daily_view_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video and day, views gained since the previous observed day."""
    return snapshots.daily_view_gain(daily_video_counters(spark, tables_dir))


def top_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed videos of each poller-local day."""
    return snapshots.top_videos_per_day(tables.valid_messages(spark, tables_dir, distinct=False))


def engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes and comments per view from each video's latest snapshot."""
    return snapshots.engagement_rates(latest_snapshot_per_video(spark, tables_dir))


def new_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many videos were first seen on each day."""
    return snapshots.new_videos_per_day(first_snapshot_per_video(spark, tables_dir))


def counter_overflow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with a counter above the 32-bit limit."""
    return snapshots.counter_overflow(tables.valid_messages(spark, tables_dir))


def summary_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each counter."""
    return snapshots.summary_statistics(tables.valid_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose poller time lags arrival by more than an hour."""
    return snapshots.late_messages(tables.valid_messages(spark, tables_dir))


def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of a video's title over observation time."""
    return snapshots.title_changes(tables.valid_messages(spark, tables_dir))


def counter_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose views, likes or comments fell against the previous one."""
    return snapshots.counter_regressions(tables.valid_messages(spark, tables_dir))


def reject_invalid_rows(spark: SparkSession, tables_dir: str,
                        rejects_table: str | None = None) -> DataFrame:
    """Every distinct message the keyed table refuses, with the reason.

    The rows are appended to the rejects table (a Parquet folder, one subfolder
    per run) and this run's rows are returned.
    """
    rejects_table = rejects_table or new_work_dir(spark, "rejects")
    decoded = messages.distinct_messages(tables.decoded_topic(spark, tables_dir))
    run = f"{rejects_table}/run={uuid.uuid4().hex}"
    topic_audit.rejected_messages(decoded).write.mode("append").parquet(run)
    return spark.read.parquet(run)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per arrival day and reason."""
    decoded = messages.distinct_messages(tables.decoded_topic(spark, tables_dir))
    return topic_audit.reject_reason_counts(topic_audit.rejected_messages(decoded))


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: landed rows, distinct messages, copies and producer resends."""
    return topic_audit.duplicate_report(tables.read_topic(spark, tables_dir))


def topic_partition_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: offset range, count, gaps and time range."""
    return topic_audit.partition_offsets(tables.read_topic(spark, tables_dir))


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per field layout and key presence."""
    return topic_audit.schema_drift(tables.read_topic(spark, tables_dir))


def sampled_message_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    """A reproducible 1% sample of decoded messages for manual audit."""
    return topic_audit.sample_messages(topic_replay(spark, tables_dir), fraction, seed)


def approx_distinct_videos_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct videos with valid messages per arrival day."""
    return topic_audit.approx_distinct_videos_per_day(
        tables.valid_messages(spark, tables_dir, distinct=False))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos holding at least 1% of valid messages."""
    return topic_audit.heavy_hitters(tables.valid_messages(spark, tables_dir))


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily views per day."""
    return topic_audit.view_quantiles(daily_video_counters(spark, tables_dir))


def delimited_field_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six fields cut from message text by position, as the delimited layout reads."""
    landed = messages.distinct_messages(tables.read_topic(spark, tables_dir))
    return landed.select("topic", "partition", "offset",
                         *messages.delimited_fields(F.col("value")))


def view_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First message at which each video reaches each view milestone (batch form)."""
    return snapshots.view_milestones(tables.valid_messages(spark, tables_dir, distinct=False))
