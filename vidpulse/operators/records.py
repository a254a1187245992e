"""The same videos in several places: one history of all readings, and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import timecols
from vidpulse.operators.snapshots import COUNTERS
from vidpulse.schemas import POLLER_UTC_OFFSET_HOURS, STORE_COLUMNS

READING = ["video_id", "day", "observed_at", "title", *COUNTERS]


def counter_history(details: DataFrame, valid: DataFrame, stored: DataFrame,
                    exported: DataFrame) -> DataFrame:
    """Every different reading of a video's counters, with how often each source has it.

    ``details`` are API snapshots, ``valid`` distinct messages, ``stored`` and ``exported``
    rows of the keyed table and the warehouse, which know the day alone. A NULL equals only
    a NULL. Readings without a video id are left out.
    """
    untimed = F.lit(None).cast("timestamp_ntz")
    at = F.col("observed_at")
    times = {"responses": (details, timecols.wall_clock(at, POLLER_UTC_OFFSET_HOURS), None),
             "messages": (valid, at, None),
             "stored": (stored, untimed, F.col("updated_at")),
             "exported": (exported, untimed, F.col("updated_at"))}
    readings = None
    for name, (rows, time, day) in times.items():
        part = rows.select("video_id", (F.to_date(time) if day is None else day).alias("day"),
                           time.alias("observed_at"), "title", *COUNTERS, F.lit(name).alias("source"))
        readings = part if readings is None else readings.unionByName(part)
    return readings.where("video_id != ''").groupBy(*READING).agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in times])


def reconcile_warehouse(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Per video: whether it is stored, its warehouse records, and those equal to the stored row.

    Equal rows of both tables are counted together first, so nothing is joined and a video
    with many records takes no more than a row for each different one.
    """
    both = stored.select(*STORE_COLUMNS, F.lit(True).alias("is_stored")).unionByName(
        exported.select(*STORE_COLUMNS, F.lit(False).alias("is_stored"))).where("video_id is not null")
    rows = both.groupBy(*STORE_COLUMNS).agg(F.max("is_stored").alias("is_stored"),
                                            F.count_if(~F.col("is_stored")).alias("records"))
    matching = F.sum(F.when(F.col("is_stored"), F.col("records")).otherwise(0))
    return rows.groupBy("video_id").agg(F.max("is_stored").alias("stored"),
                                        F.sum("records").alias("records"), matching.alias("matching"))
