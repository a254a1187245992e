"""Batch jobs over landed API responses. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import crawl, graph, holdings, snapshots
from vidpulse.schemas import PLAYLIST_PAGES_SCHEMA, VIDEO_PAGES_SCHEMA
from vidpulse.session import new_work_dir
from vidpulse.sources import tables


def _playlist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(spark.read.schema(PLAYLIST_PAGES_SCHEMA).parquet(
        tables.table_path(tables_dir, "playlist_pages")))


def _video_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(spark.read.schema(VIDEO_PAGES_SCHEMA).parquet(
        tables.table_path(tables_dir, "video_pages")))


def parsed_chain(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed playlist pages, parsed, and those with a place in their crawl's chain."""
    parsed = graph.materialize(crawl.parse_playlist_pages(_playlist_pages(spark, tables_dir)))
    return parsed, crawl.page_chain(parsed)


def video_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed video item of the landed detail responses."""
    return crawl.video_details(crawl.video_items(_video_pages(spark, tables_dir)))


def playlist_pages_scan(spark: SparkSession, tables_dir: str,
                        side_outputs: str | None = None) -> DataFrame:
    """Each crawl's ordered video ids, following page tokens from page 0.

    The items without a video id and the crawls whose chain stopped at a token
    without a successful response are recorded in ``side_outputs`` (a fresh work
    folder by default) as ``quarantined_items`` and ``broken_crawls``.
    """
    side_outputs = side_outputs or new_work_dir(spark, "playlist_scan")
    parsed, chain = parsed_chain(spark, tables_dir)
    chain = graph.materialize(chain)
    crawl.quarantined_items(chain).write.mode("overwrite").parquet(
        f"{side_outputs}/quarantined_items")
    crawl.broken_crawls(chain, parsed).write.mode("overwrite").parquet(
        f"{side_outputs}/broken_crawls")
    return crawl.scanned_items(chain)


def _scan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, chain = parsed_chain(spark, tables_dir)
    return crawl.scanned_items(chain)


def page_chain_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful page with its place in its crawl's chain, or NULL."""
    _, chain = parsed_chain(spark, tables_dir)
    return chain.select("fetch_id", "run_id", "playlist_id", "page_token", "next_token",
                        chain["page_no"].cast("int").alias("page_no"))


def video_details_fetch(spark: SparkSession, tables_dir: str,
                        side_outputs: str | None = None) -> DataFrame:
    """One snapshot per returned, well-formed video item.

    Malformed items and requests that returned no usable page (with their
    status) are recorded in ``side_outputs`` (a fresh work folder by default) as
    ``quarantined_items`` and ``failed_requests``. Follow-up pages requested with
    a next-page token are landed rows like any other and are flattened the same way.
    """
    side_outputs = side_outputs or new_work_dir(spark, "video_fetch")
    landed = _video_pages(spark, tables_dir)
    items = graph.materialize(crawl.video_items(landed))
    items.where(~F.col("accepted")).write.mode("overwrite").parquet(
        f"{side_outputs}/quarantined_items")
    crawl.failed_video_requests(landed).write.mode("overwrite").parquet(
        f"{side_outputs}/failed_requests")
    return crawl.video_details(items)


def collect_video_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed item joined with the snapshot fetched for it in the same run."""
    return crawl.collect_snapshots(_scan_items(spark, tables_dir),
                                   video_snapshots(spark, tables_dir))


def playlist_run_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: distinct videos and their summed counters."""
    return crawl.playlist_run_totals(collect_video_snapshots(spark, tables_dir))


def playlist_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos added or removed between consecutive complete crawls of a playlist."""
    _, chain = parsed_chain(spark, tables_dir)
    return crawl.membership_changes(crawl.scanned_items(chain), crawl.crawl_outcomes(chain))


def playlist_crawl_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: responses, errors, chain length, completeness, items, expected."""
    parsed, chain = parsed_chain(spark, tables_dir)
    return crawl.crawl_health(parsed, chain)


def missing_video_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed videos for which the run got no accepted details."""
    return crawl.missing_details(_scan_items(spark, tables_dir),
                                 video_snapshots(spark, tables_dir), _video_pages(spark, tables_dir))


def gone_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos whose lookups turned empty after earlier successful ones."""
    return crawl.gone_videos(_video_pages(spark, tables_dir))


def hidden_counters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, how often likes, comments or views were left out."""
    return crawl.hidden_counters(crawl.video_items(_video_pages(spark, tables_dir)))


def channel_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and day: videos observed and summed latest views."""
    return crawl.channel_daily_views(video_snapshots(spark, tables_dir))


def api_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses per source, day and status."""
    return crawl.api_error_summary(_playlist_pages(spark, tables_dir),
                                   _video_pages(spark, tables_dir))


def discovery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from publication to the collector's first sighting."""
    return crawl.discovery_latency(video_snapshots(spark, tables_dir),
                                   tables.valid_messages(spark, tables_dir, distinct=False))


def playlist_overlap_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of playlists connected by shared videos."""
    return crawl.overlap_components(_scan_items(spark, tables_dir))


def missed_playlist_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active tracked playlists that a run did not crawl to the end, with why."""
    parsed, chain = parsed_chain(spark, tables_dir)
    return crawl.missed_crawls(tables.read_table(spark, tables_dir, "playlists"), parsed, chain)


def paced_detail_requests(spark: SparkSession, tables_dir: str, interval: float = 5) -> DataFrame:
    """Every video lookup of each run with its number and due time, ``interval`` seconds apart.

    ``sources.api.fetch_paced`` sends them at that rate, whatever the number of workers.
    """
    return crawl.paced_requests(_scan_items(spark, tables_dir), interval)


def playlist_daily_views(spark: SparkSession, tables_dir: str, first_day: str = "2026-03-01",
                         last_day: str = "2026-05-30") -> DataFrame:
    """Per playlist and day, the total views of the videos that it held."""
    _, chain = parsed_chain(spark, tables_dir)
    chain = graph.materialize(chain)
    daily = snapshots.daily_counters(tables.valid_messages(spark, tables_dir))
    return holdings.playlist_daily_views(crawl.scanned_items(chain), crawl.crawl_outcomes(chain), daily,
                                         first_day, last_day)
