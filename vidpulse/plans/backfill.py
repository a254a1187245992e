"""Catch up on past daily runs, with a ledger of the finished ones.

Runs are worked off in steps, oldest first. A step publishes its runs' snapshots, adds the
videos that are new to the keyed table and then enters its runs into the ledger. All of it
lies in folders named after the step, so a step that was broken off is simply done
again, and a restart goes on behind the last run in the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions import timecols
from vidpulse.operators import crawl, store
from vidpulse.operators.graph import materialize
from vidpulse.plans import crawl_reports
from vidpulse.plans.daily_refresh import place_in_topic, snapshot_messages
from vidpulse.schemas import POLLER_UTC_OFFSET_HOURS, STORE_COLUMNS, STORE_SCHEMA, TOPIC_SCHEMA
from vidpulse.session import new_work_dir
from vidpulse.sources import tables, warehouse
from vidpulse.streaming.batches import BatchFolders, path_exists

RUNS_PER_STEP = 30
TOPIC_PARTITIONS = 8

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("items", T.LongType()), T.StructField("snapshots", T.LongType()),
    T.StructField("new_videos", T.LongType())])


class Backfill:
    """The tables of a backfill under one work folder."""

    def __init__(self, spark: SparkSession, work: str) -> None:
        self.spark = spark
        self.topic = BatchFolders(f"{work}/topic", TOPIC_SCHEMA)
        self.stored = BatchFolders(f"{work}/store", STORE_SCHEMA)
        self.ledger = BatchFolders(f"{work}/ledger", LEDGER_SCHEMA)

    def run_step(self, step: int, runs: DataFrame, items: DataFrame, collected: DataFrame) -> None:
        """Publish, store and enter the given ``runs`` (``run_id``, ``started_at``)."""
        snapshots = materialize(collected.join(runs, "run_id"))
        published = place_in_topic(snapshot_messages(snapshots), self.topic.read(self.spark, before=step),
                                   "video_stats", TOPIC_PARTITIONS)
        self.topic.write(published, step)

        # Of the runs in the step, the first one that has a video adds it.
        order = F.struct("started_at", "run_id", "playlist_id", "page_no", "position")
        observed = timecols.wall_clock(F.col("observed_at"), POLLER_UTC_OFFSET_HOURS)
        first = snapshots.withColumn("updated_at", F.to_date(observed)).groupBy("video_id").agg(
            F.min_by(F.struct("run_id", *STORE_COLUMNS[1:]), order).alias("row")) \
            .select("video_id", "row.*")
        stored = self.stored.read(self.spark, before=step).hint("merge")  # it grows, so no broadcast
        new = materialize(first.join(stored, "video_id", "left_anti"))
        self.stored.write(new, step)

        entries = runs
        for name, rows in (("items", items), ("snapshots", snapshots), ("new_videos", new)):
            counts = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
            entries = entries.join(counts, "run_id", "left")
        self.ledger.write(entries.fillna(0, ["items", "snapshots", "new_videos"]), step)


def daily_backfill(spark: SparkSession, tables_dir: str, work: str | None = None,
                   runs_per_step: int = RUNS_PER_STEP) -> DataFrame:
    """Do every daily run that isn't in the ledger yet and report what each run added.

    The keyed table starts as the stored one. Its final state is written to
    ``<work>/stored_videos`` and exported by date to ``<work>/export/video_stats``; the published
    messages lie in ``<work>/topic``. Calling it again with the same ``work`` after a stop at any
    point gives the same tables and report.
    """
    work = work or new_work_dir(spark, "backfill")
    state = Backfill(spark, work)
    if not path_exists(spark, f"{state.stored.root}/batch=-1/_SUCCESS"):
        state.stored.seed(store.read_keyed_table(spark, tables.table_path(tables_dir, "stored_videos")))

    parsed, chain = crawl_reports.parsed_chain(spark, tables_dir)
    finished = state.ledger.read(spark)
    waiting = parsed.groupBy("run_id").agg(F.min("fetched_at").alias("started_at")) \
        .join(finished, "run_id", "left_anti")
    # One row per run, so a window over all of them stays small.
    place = F.row_number().over(Window.orderBy("started_at", "run_id")) - 1
    steps = materialize(waiting.withColumn("step", F.floor(place / runs_per_step)))
    last = steps.agg(F.max("step")).first()[0]
    if last is not None:
        done = finished.agg(F.max("batch")).first()[0]
        items = materialize(crawl.scanned_items(chain).join(steps, "run_id", "left_semi"))
        collected = materialize(crawl.collect_snapshots(items, crawl_reports.video_snapshots(spark, tables_dir)))
        for number in range(last + 1):
            runs = steps.where(F.col("step") == number).drop("step")
            state.run_step(number + (0 if done is None else done + 1), runs, items, collected)

    final = state.stored.read(spark).select(*STORE_COLUMNS)
    final.write.mode("overwrite").parquet(f"{work}/stored_videos")
    warehouse.write_partitions(final, f"{work}/export/video_stats", mode="overwrite")
    before = state.stored.read(spark, before=0).count()
    so_far = Window.orderBy("started_at", "run_id")
    return state.ledger.read(spark).drop("batch").withColumn(
        "stored_videos", F.lit(before) + F.sum("new_videos").over(so_far))
