"""What playlists tell about their videos: related ones, the effect of an addition, and charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import timecols
from vidpulse.operators import snapshots
from vidpulse.operators.crawl import CRAWL
from vidpulse.operators.graph import materialize
from vidpulse.schemas import POLLER_UTC_OFFSET_HOURS


def views_on(daily: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each wanted ``video_id`` and ``day`` with the video's last known ``views`` by then.

    NULL before the first day with known views and after the last one. Wanted days are laid
    among the observed ones, so a video takes one row per day, however often it is asked for.
    """
    known = daily.where(F.col("views").isNotNull()).select("video_id", "day", "views")
    asked = wanted.select("video_id", "day", F.lit(None).cast("bigint").alias("views"))
    days = known.unionByName(asked).groupBy("video_id", "day").agg(F.max("views").alias("views"))
    video = Window.partitionBy("video_id")
    last_day = F.max(F.when(F.col("views").isNotNull(), F.col("day"))).over(video)
    so_far = F.last("views", ignorenulls=True).over(video.orderBy("day"))
    return days.select("video_id", "day", F.when(F.col("day") <= last_day, so_far).alias("views"))


def playlist_add_effect(changes: DataFrame, outcomes: DataFrame, daily: DataFrame,
                        span: int) -> DataFrame:
    """Views that each video added to a playlist gained in the ``span`` days before and after.

    A gain is NULL where the views on one of its two days are unknown.
    """
    added_on = F.to_date(timecols.wall_clock("first_fetched_at", POLLER_UTC_OFFSET_HOURS))
    additions = changes.where("change = 'added'").join(outcomes.select(*CRAWL, "first_fetched_at"), CRAWL) \
        .select(*CRAWL, "video_id", added_on.alias("added_on"))
    asked = additions.select("*", F.explode(F.array(*map(F.lit, (-span, 0, span)))).alias("offset")) \
        .withColumn("day", F.date_add("added_on", F.col("offset")))

    def views(offset: int) -> Column:
        return F.max(F.when(F.col("offset") == offset, F.col("views")))

    return asked.join(views_on(daily, asked), ["video_id", "day"], "left") \
        .groupBy("playlist_id", "run_id", "video_id", "added_on").agg(
            (views(0) - views(-span)).alias("gain_before"), (views(span) - views(0)).alias("gain_after"))


def weekly_region_charts(playlists: DataFrame, items: DataFrame, daily: DataFrame, k: int) -> DataFrame:
    """The ``k`` videos that gained the most views per region and week.

    A video belongs to the regions of all playlists that ever listed it; NULL is a region too.
    """
    week = F.date_sub("day", F.weekday("day")).alias("week_start")
    gains = snapshots.daily_view_gain(daily).groupBy("video_id", week).agg(F.sum("gain").alias("gain")) \
        .where(F.col("gain").isNotNull())
    titles = daily.groupBy("video_id", week).agg(F.max_by("title", "day").alias("title"))
    listed = items.select("playlist_id", "video_id").distinct()
    regions = listed.join(playlists.select("playlist_id", "region"), "playlist_id") \
        .select("region", "video_id").distinct()
    order = Window.partitionBy("region", "week_start").orderBy(F.desc("gain"), "video_id")
    ranked = regions.join(gains, "video_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(titles, ["video_id", "week_start"]).select(
        "region", "week_start", "rank", "video_id", "title", "gain")


def related_videos(items: DataFrame, latest: DataFrame, k: int) -> DataFrame:
    """For each video the ``k`` others whose playlists overlap most with its own.

    ``score`` is the number of playlists with both videos over that with at least one. Ties go
    to the most viewed, then to the smaller id.

    Videos in exactly the same playlists are alike to all others, so they are taken as one
    class, and classes are compared instead of videos. Of a class, only its ``k`` + 1 most
    viewed videos can be among anyone's first ``k``. So a long playlist costs as much as the
    different sets of playlists that its videos are in, not the square of its length.
    """
    listed = materialize(items.select("playlist_id", "video_id").distinct())
    # Equal sets of playlists give equal sums of their hashes, in any order.
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "playlist_id")).alias(f"mark{seed}") for seed in (1, 2)]
    videos = listed.groupBy("video_id").agg(F.count(F.lit(1)).alias("playlists"), *marks) \
        .join(latest.select("video_id", "views"), "video_id", "left")
    alike = ["playlists", "mark1", "mark2"]
    named = materialize(videos.join(videos.groupBy(*alike).agg(F.min("video_id").alias("class")), alike)
                        .select("class", "video_id", "playlists", "views"))

    most_viewed = [F.desc_nulls_last("views"), F.asc("video_id")]
    first = named.withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy(*most_viewed))) \
        .where(F.col("place") <= k + 1)
    best = first.where("place = 1").select("class", "playlists", "views", "video_id")

    holds = listed.join(best.select("class"), F.col("video_id") == F.col("class"), "left_semi") \
        .select("playlist_id", F.col("video_id").alias("class"))
    shared = holds.join(holds.withColumnRenamed("class", "other"), "playlist_id") \
        .groupBy("class", "other").agg(F.count(F.lit(1)).alias("shared"))
    sizes = best.select("class", F.col("playlists").alias("own"))
    score = F.col("shared") / (F.col("own") + F.col("playlists") - F.col("shared"))
    pairs = shared.join(sizes, "class").join(best.withColumnRenamed("class", "other"), "other") \
        .withColumn("score", score)

    # The first k + 1 videos come from the k + 1 classes whose best video is first.
    order = Window.partitionBy("class").orderBy(F.desc("score"), *most_viewed)
    near = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1) \
        .select("class", "other", "shared", "score")
    members = first.select(F.col("class").alias("other"), "video_id", "views")
    ranked = near.join(members, "other").withColumn("place", F.row_number().over(order)) \
        .where(F.col("place") <= k + 1)
    lists = ranked.groupBy("class").agg(F.array_sort(F.collect_list(
        F.struct("place", F.col("video_id").alias("related_id"), "shared", "score"))).alias("related"))

    others = F.filter("related", lambda r: r["related_id"] != F.col("video_id"))
    return named.join(lists, "class").select("video_id", F.posexplode(F.slice(others, 1, k)).alias("at", "r")) \
        .select("video_id", (F.col("at") + 1).alias("rank"), "r.related_id", "r.shared", "r.score")
