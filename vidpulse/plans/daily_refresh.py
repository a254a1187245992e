"""The daily run, composed of the library's jobs.

1. collect: crawl items joined with the video snapshots of the same run;
2. publish: each snapshot becomes a keyed JSON message appended to the topic;
3. ingest: the topic streams into the keyed table (first snapshot wins),
   invalid messages go to the rejects table, progress is checkpointed;
4. export: the keyed table is written as CSV by ``updated_at``, each date whole;
5. warehouse: the export's date partitions replace those of the warehouse table.

Every step can run again on the same work folder: the stream resumes from its
checkpoint, a republished snapshot arrives after its first copy and so never
wins, and the export and the warehouse replace whole dates with equal content.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import messages
from vidpulse.operators import crawl, sequence, store, topic_audit
from vidpulse.operators.graph import materialize
from vidpulse.plans import crawl_reports
from vidpulse.schemas import STORE_COLUMNS, TOPIC_SCHEMA
from vidpulse.session import new_work_dir
from vidpulse.sources import tables, warehouse
from vidpulse.streaming import ingest
from vidpulse.streaming.batches import path_exists, topic_stream

_PUBLISH_ORDER = ["observed_at", "run_id", "playlist_id", "page_no", "position"]


def snapshot_messages(collected: DataFrame) -> DataFrame:
    """Collected snapshots encoded as keyed messages in the topic's layout."""
    key, value = messages.encode_message(F.col("video_id"), F.col("title"), F.col("views"),
                                         F.col("comments"), F.col("likes"), F.col("observed_at"))
    return collected.select("run_id", "playlist_id", "page_no", "position", "observed_at",
                            key.alias("key"), value.alias("value"))


def place_in_topic(encoded: DataFrame, existing: DataFrame, topic_name: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Give messages their places in a topic, behind all ``existing`` ones, as Kafka would.

    Partitions come from a hash of the key over the topic's partition count, so a
    video's messages share a partition. Offsets continue each partition's last
    offset in publish order, and broker times follow every existing message,
    rising with observation time.
    """
    stats = existing.agg(F.countDistinct("partition").alias("n"),
                         F.max(F.unix_micros("timestamp")).alias("last"),
                         F.first("topic", ignorenulls=True).alias("topic")).first()
    partitions = partitions or max(int(stats["n"] or 0), 1)
    name = topic_name or stats["topic"] or "video_stats"
    last_offsets = existing.groupBy("partition").agg(F.max("offset").alias("_last"))
    placed = encoded.select("*", topic_audit.target_partition(F.col("key"), partitions)
                            .alias("partition"))
    numbered = sequence.numbered(placed, "partition", _PUBLISH_ORDER, "_n")
    base_micros = F.lit(stats["last"]) if stats["last"] is not None else \
        F.lit(time.time_ns() // 1000)
    first_obs = encoded.agg(F.min("observed_at")).scalar()
    offset = F.coalesce(F.col("_last"), F.lit(-1)) + F.col("_n") + 1
    return numbered.join(last_offsets, "partition", "left").select(
        "key", "value", F.lit(name).alias("topic"), "partition", offset.alias("offset"),
        F.timestamp_micros(base_micros + F.lit(1_000_000)
                           + F.unix_micros("observed_at") - F.unix_micros(first_obs))
        .alias("timestamp"),
        F.lit(1).alias("timestampType"),
        "run_id", "playlist_id", "page_no", "position")


def append_to_topic(spark: SparkSession, encoded: DataFrame, existing: DataFrame,
                    folder: str, topic_name: str | None = None) -> DataFrame:
    """Append messages to a landed topic folder. Returns the appended topic rows."""
    rows = place_in_topic(materialize(encoded), existing, topic_name)
    rows.select(*TOPIC_SCHEMA.fieldNames()).write.mode("append").parquet(folder)
    return rows


def publish_snapshot_messages(spark: SparkSession, tables_dir: str,
                              topic_folder: str | None = None) -> DataFrame:
    """Encode each collected snapshot as a keyed message and append it to the topic."""
    topic_folder = topic_folder or new_work_dir(spark, "topic") + "/appended"
    collected = crawl_reports.collect_video_snapshots(spark, tables_dir)
    published = append_to_topic(spark, snapshot_messages(collected),
                                tables.read_topic(spark, tables_dir), topic_folder)
    return published.select("run_id", "playlist_id", "page_no", "position", "key", "value")


def land_crawl(spark: SparkSession, playlists: DataFrame, transport, run_id: int,
               landing_dir: str, interval: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Crawl the active playlists and the videos they list, appending the raw
    responses to ``playlist_pages`` and ``video_pages`` under ``landing_dir``.

    The playlist pages are landed first; the listed ids are then read back from
    the landed pages (chains followed as in every other job) and looked up, so a
    failure after the first step can resume from what was landed. With ``interval``,
    every listed item is looked up, that many seconds after the one before.
    """
    from vidpulse.sources import api

    pages_path = tables.table_path(landing_dir, "playlist_pages")
    videos_path = tables.table_path(landing_dir, "video_pages")
    api.crawl_playlists(playlists, transport, run_id).write.mode("append").parquet(pages_path)
    landed_pages = spark.read.parquet(pages_path).where(F.col("run_id") == F.lit(run_id))
    chain = crawl.page_chain(crawl.parse_playlist_pages(landed_pages))
    listed = crawl.scanned_items(chain)
    details = api.fetch_video_pages(listed, transport, run_id) if interval is None else \
        api.fetch_paced(crawl.paced_requests(listed, interval), transport, interval)
    details.write.mode("append").parquet(videos_path)
    return spark.read.parquet(pages_path), spark.read.parquet(videos_path)


def _existing_topic(spark: SparkSession, tables_dir: str, appended: str) -> DataFrame:
    landed = tables.read_topic(spark, tables_dir)
    if path_exists(spark, appended):
        landed = landed.unionByName(spark.read.schema(TOPIC_SCHEMA).parquet(appended))
    return landed


def daily_refresh(spark: SparkSession, tables_dir: str, work: str | None = None,
                  database: str | None = None) -> DataFrame:
    """Run collect, publish, ingest, export and warehouse publish; return the
    warehouse table afterwards. Re-running with the same ``work`` changes nothing
    in the keyed table or the warehouse."""
    work = work or new_work_dir(spark, "daily_refresh")
    database = database or f"vidpulse_daily_{uuid.uuid5(uuid.NAMESPACE_URL, work).hex[:8]}"
    appended = f"{work}/topic/appended"

    collected = crawl_reports.collect_video_snapshots(spark, tables_dir)
    existing = _existing_topic(spark, tables_dir, appended)
    append_to_topic(spark, snapshot_messages(collected), existing, appended)

    stream = topic_stream(spark, tables.table_path(tables_dir, "topic_messages")).unionByName(
        topic_stream(spark, appended))
    stored = store.read_keyed_table(spark, tables.table_path(tables_dir, "stored_videos"))
    keyed = ingest.ingest_topic(stream, stored, f"{work}/store", f"{work}/ingest_checkpoint")

    export_path = f"{work}/export/video_stats"
    warehouse.write_partitions(keyed.table(spark), export_path, mode="overwrite")

    warehouse_path = f"{work}/warehouse/video_stats"
    qualified = warehouse.register_table(spark, database, warehouse_path)
    warehouse.publish_partitions(spark, qualified, warehouse.read_partitions(spark, export_path))
    return spark.table(qualified).select(*STORE_COLUMNS)

