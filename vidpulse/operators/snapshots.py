"""Per-video views of the decoded topic: first and latest snapshots, daily counters
and the reports derived from them.

Inputs are decoded messages (``functions.messages.decode_messages``) restricted to
valid ones. First/last/largest selections use ``min_by``/``max_by`` over the
arrival order, which Spark aggregates partially on the map side, so a video with a
large share of all messages does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import timecols
from vidpulse.functions.messages import arrival_order
from vidpulse.operators import sequence
from vidpulse.schemas import INT32_MAX, POLLER_UTC_OFFSET_HOURS

SNAPSHOT_FIELDS = ["title", "views", "comments", "likes"]
COUNTERS = ["views", "comments", "likes"]


def first_snapshots(valid: DataFrame, with_arrival: bool = False) -> DataFrame:
    """The first arriving valid message of each video, as a keyed-table row.

    ``with_arrival`` adds the message's place in arrival order.

    ``updated_at`` is the date of the message's poller time. Later messages never
    change the row, whatever their time or counters; copies are harmless.
    """
    arrival = ["arrived_at", "partition", "offset", "topic"] if with_arrival else []
    first = valid.groupBy("video_id").agg(
        F.min_by(F.struct(*SNAPSHOT_FIELDS, "observed_at", *arrival), arrival_order()).alias("m"))
    return first.select("video_id", *[F.col(f"m.{c}").alias(c) for c in SNAPSHOT_FIELDS],
                        F.to_date("m.observed_at").alias("updated_at"),
                        *[F.col(f"m.{c}").alias(c) for c in arrival])


def latest_snapshots(valid: DataFrame) -> DataFrame:
    """The last arriving valid message of each video, with its times."""
    last = valid.groupBy("video_id").agg(
        F.max_by(F.struct(*SNAPSHOT_FIELDS, "observed_at", "arrived_at"), arrival_order())
        .alias("m"))
    return last.select("video_id", *[F.col(f"m.{c}").alias(c) for c in SNAPSHOT_FIELDS],
                       F.col("m.observed_at").alias("observed_at"),
                       F.col("m.arrived_at").alias("arrived_at"))


def _observation_order():
    return F.struct("observed_at", "arrived_at", "partition", "offset", "topic")


def daily_counters(valid_distinct: DataFrame) -> DataFrame:
    """Per video and poller-local day: the day's last snapshot and its message count."""
    timed = valid_distinct.where(F.col("observed_at").isNotNull())
    daily = timed.groupBy("video_id", F.to_date("observed_at").alias("day")).agg(
        F.max_by(F.struct(*SNAPSHOT_FIELDS), _observation_order()).alias("m"),
        F.count(F.lit(1)).alias("snapshots"))
    return daily.select("video_id", "day", *[F.col(f"m.{c}").alias(c) for c in SNAPSHOT_FIELDS],
                        "snapshots")


def daily_view_gain(daily: DataFrame) -> DataFrame:
    """Views gained since each video's previous observed day with known views.

    A video has one row per day, so partitioning by video stays small.
    """
    rows = daily.where(F.col("views").isNotNull()).select("video_id", "day", "views")
    w = Window.partitionBy("video_id").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_views = F.lag("views").over(w)
    return rows.select(
        "video_id", "day", "views", prev_day.alias("previous_day"),
        (F.col("views") - prev_views).alias("gain"),
        F.date_diff("day", prev_day).cast("int").alias("days_between"))


def top_videos_per_day(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos of each poller-local day.

    A video's score is its largest views of the day; ties go to the smaller id.
    The rank filter lets Spark keep only the top ``k`` per day before the shuffle.
    """
    scored = (valid.where(F.col("observed_at").isNotNull() & F.col("views").isNotNull())
              .groupBy(F.to_date("observed_at").alias("day"), "video_id")
              .agg(F.max("views").alias("views")))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("video_id").asc())
    ranked = scored.select("day", F.row_number().over(w).alias("rank"), "video_id", "views")
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), "video_id", "views")


def engagement_rates(latest: DataFrame) -> DataFrame:
    """Likes and comments per view of each video's latest snapshot."""
    usable = F.col("views").isNotNull() & (F.col("views") != 0)

    def rate(numerator: str):
        return F.when(usable & F.col(numerator).isNotNull(),
                      F.col(numerator).cast("double") / F.col("views").cast("double"))

    return latest.select("video_id", "views", "likes", "comments",
                         rate("likes").alias("like_rate"), rate("comments").alias("comment_rate"))


def new_videos_per_day(first: DataFrame) -> DataFrame:
    """How many videos were first seen on each date (NULL date as its own row)."""
    return first.groupBy("updated_at").agg(F.count(F.lit(1)).alias("videos"))


def counter_overflow(valid_distinct: DataFrame) -> DataFrame:
    """Messages with a counter a 32-bit store could not hold."""
    flags = {c: F.coalesce(F.col(c) > F.lit(INT32_MAX), F.lit(False)) for c in COUNTERS}
    return valid_distinct.where(flags["views"] | flags["comments"] | flags["likes"]).select(
        "topic", "partition", "offset", "video_id", *COUNTERS,
        *[flags[c].alias(f"over_{c}") for c in COUNTERS])


def summary_statistics(valid_distinct: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each counter.

    One global aggregation computes all fifteen values, then the row is unpivoted,
    so there is always one row per counter even when no message has a value.
    """
    aggs = []
    for c in COUNTERS:
        aggs += [F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"),
                 F.stddev_samp(c).alias(f"{c}_sd"), F.min(c).alias(f"{c}_min"),
                 F.max(c).alias(f"{c}_max")]
    one = valid_distinct.agg(*aggs)
    rows = ", ".join(f"'{c}', {c}_n, {c}_mean, {c}_sd, {c}_min, {c}_max" for c in COUNTERS)
    return one.selectExpr(
        f"stack({len(COUNTERS)}, {rows}) as (`column`, n, mean, stddev, min, max)")


def late_messages(valid_distinct: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Messages whose poller time lags their arrival by more than the threshold."""
    arrived_local = timecols.wall_clock("arrived_at", POLLER_UTC_OFFSET_HOURS)
    timed = valid_distinct.where(F.col("observed_at").isNotNull()).select(
        "topic", "partition", "offset", "video_id", "observed_at",
        arrived_local.alias("arrived_local"))
    lag = timecols.ntz_seconds_between(F.col("arrived_local"), F.col("observed_at"))
    return timed.select("*", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > F.lit(threshold_seconds))


def title_changes(valid_distinct: DataFrame) -> DataFrame:
    """Each message whose title differs from the video's previous message's title.

    Messages are ordered by poller time, then arrival; comparison is exact.
    """
    timed = valid_distinct.where(F.col("title").isNotNull() & F.col("observed_at").isNotNull())
    seq = sequence.with_previous(
        timed.select("topic", "partition", "offset", "arrived_at", "video_id", "observed_at",
                     "title"),
        keys=["video_id"], order=["observed_at", "arrived_at", "partition", "offset", "topic"],
        carry=["title"], bucket=sequence.hour_bucket_ntz("observed_at"))
    return seq.where(F.col("prev_title").isNotNull() & (F.col("prev_title") != F.col("title"))) \
        .select("topic", "partition", "offset", "video_id", "observed_at",
                F.col("prev_title").alias("old_title"), F.col("title").alias("new_title"))


def counter_regressions(valid_distinct: DataFrame) -> DataFrame:
    """Messages where a counter fell below the video's previous value of it."""
    timed = valid_distinct.where(F.col("observed_at").isNotNull())
    stacked = timed.selectExpr(
        "topic", "`partition`", "`offset`", "arrived_at", "video_id", "observed_at",
        "stack(3, 'views', views, 'likes', likes, 'comments', comments) as (counter, value)",
    ).where(F.col("value").isNotNull())
    seq = sequence.with_previous(
        stacked, keys=["video_id", "counter"],
        order=["observed_at", "arrived_at", "partition", "offset", "topic"],
        carry=["value"], bucket=sequence.hour_bucket_ntz("observed_at"))
    return seq.where(F.col("value") < F.col("prev_value")).select(
        "topic", "partition", "offset", "counter", "video_id", "observed_at",
        F.col("prev_value").alias("previous"), "value")


# View counts whose first crossing is reported.
VIEW_MILESTONES = [1_000_000, 10_000_000, 100_000_000, 1_000_000_000]


def view_milestones(valid: DataFrame, milestones=VIEW_MILESTONES) -> DataFrame:
    """The first message in arrival order at which each video reaches each milestone."""
    levels = F.array(*[F.lit(m).cast("bigint") for m in milestones])
    reached = valid.where(F.col("views").isNotNull()).select(
        "*", F.explode(F.filter(levels, lambda m: F.col("views") >= m)).alias("milestone"))
    first = reached.groupBy("video_id", "milestone").agg(
        F.min_by(F.struct("topic", "partition", "offset", "arrived_at", "views"),
                 arrival_order()).alias("m"))
    return first.select("video_id", "milestone", "m.topic", "m.partition", "m.offset",
                        "m.arrived_at", "m.views")
