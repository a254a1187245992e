"""What playlists held on each day, and how often it had been viewed by then.

Crawls and counters have gaps. A playlist's last complete crawl and a video's last known
views hold until the next ones. Both are laid out by day, so that they meet in a plain join
on video and day, whose size grows with the days and never with their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import timecols
from vidpulse.operators.crawl import CRAWL
from vidpulse.schemas import POLLER_UTC_OFFSET_HOURS


def carried_forward(rows: DataFrame, key: str, first_day: str, last_day: str) -> DataFrame:
    """Each row on its ``day`` and all days until the next row of the same ``key``.

    Only days from ``first_day`` to ``last_day`` are returned; rows from before still count.
    ``key`` and ``day`` must identify a row.
    """
    following = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    spans = rows.withColumn("_until", F.coalesce(F.least(F.date_sub(following, 1), last), last)) \
        .withColumn("_from", F.greatest("day", first)).where("_from <= _until")
    others = [c for c in rows.columns if c != "day"]
    return spans.select(*others, F.explode(F.sequence("_from", "_until")).alias("day"))


def playlist_daily_views(items: DataFrame, outcomes: DataFrame, daily: DataFrame, first_day: str,
                         last_day: str) -> DataFrame:
    """Per playlist and day: videos held, those with known views, and their views.

    ``items`` are the crawls' listed videos, ``outcomes`` tells which crawls are complete, and
    ``daily`` has the videos' daily counters. A playlist's rows start with its first complete
    crawl. ``views`` is NULL where no video has known views.
    """
    day = F.to_date(timecols.wall_clock(F.col("first_fetched_at"), POLLER_UTC_OFFSET_HOURS))
    latest = outcomes.where("complete").groupBy("playlist_id", day.alias("day")).agg(
        F.max_by("run_id", F.struct("first_fetched_at", "run_id")).alias("run_id"))
    crawls = carried_forward(latest, "playlist_id", first_day, last_day)
    held = items.select(*CRAWL, "video_id").distinct().join(crawls, CRAWL)
    known = daily.where(F.col("views").isNotNull()).select("video_id", "day", "views")
    views = carried_forward(known, "video_id", first_day, last_day)
    sums = held.join(views, ["video_id", "day"], "left").groupBy("playlist_id", "day").agg(
        F.count(F.lit(1)).alias("videos"), F.count("views").alias("known"), F.sum("views").alias("views"))
    return crawls.select("playlist_id", "day").join(sums, ["playlist_id", "day"], "left").select(
        "playlist_id", "day", F.coalesce("videos", F.lit(0)).alias("videos"),
        F.coalesce("known", F.lit(0)).alias("known"), "views")
