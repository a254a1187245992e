"""Reports that join playlists with their videos' views. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import audience, crawl, graph
from vidpulse.plans import topic_reports
from vidpulse.plans.crawl_reports import parsed_chain
from vidpulse.sources import tables


def playlist_add_effect(spark: SparkSession, tables_dir: str, span: int = 7) -> DataFrame:
    """Per addition to a playlist, the video's view gain in the ``span`` days before and after."""
    chain = graph.materialize(parsed_chain(spark, tables_dir)[1])
    outcomes = crawl.crawl_outcomes(chain)
    changes = crawl.membership_changes(crawl.scanned_items(chain), outcomes)
    return audience.playlist_add_effect(changes, outcomes,
                                        topic_reports.daily_video_counters(spark, tables_dir), span)


def weekly_region_charts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` videos that gained the most views each week in each region's playlists."""
    items = crawl.scanned_items(parsed_chain(spark, tables_dir)[1])
    daily = graph.materialize(topic_reports.daily_video_counters(spark, tables_dir))
    return audience.weekly_region_charts(tables.read_table(spark, tables_dir, "playlists"), items, daily, k)


def related_videos(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """What to watch next: for each video, the ``k`` that share most of its playlists."""
    items = crawl.scanned_items(parsed_chain(spark, tables_dir)[1])
    return audience.related_videos(items, topic_reports.latest_snapshot_per_video(spark, tables_dir), k)
