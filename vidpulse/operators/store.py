"""The keyed table: one row per video id, NULL ids refused.

Spark tables have no key constraint, so the key is enforced by construction:
inserts go through an anti-join against the keys already stored, and loads keep
one row per key by an explicit order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.messages import arrival_order
from vidpulse.operators import snapshots
from vidpulse.schemas import STORE_COLUMNS, STORE_SCHEMA


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table stored as Parquet, with its declared types."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*STORE_COLUMNS)


def insert_new_keys(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate rows whose key is not stored yet (first write wins)."""
    return candidates.join(stored.select("video_id"), "video_id", "left_anti") \
        .select(*STORE_COLUMNS)


def ingest_first_snapshots(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """The keyed table after adding each new video's first valid message."""
    new = insert_new_keys(stored, snapshots.first_snapshots(valid))
    return stored.select(*STORE_COLUMNS).unionByName(new)


def merge_latest(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Upsert: every video with a valid message takes its last message's values;
    other stored rows stay; NULLs of the last message replace stored values."""
    latest = snapshots.latest_snapshots(valid).select(
        "video_id", *snapshots.SNAPSHOT_FIELDS, F.to_date("observed_at").alias("updated_at"))
    kept = stored.join(latest.select("video_id"), "video_id", "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(latest.select(*STORE_COLUMNS))


def checked_load(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows for a keyed table from records that may repeat keys.

    Returns ``(loaded, refused)``: records with a NULL or empty id are refused with
    a reason; otherwise per id the record with the earliest ``updated_at`` (NULL
    last), then the smallest ``file_path`` and ``first_line`` is kept.
    """
    bad_key = F.col("video_id").isNull() | (F.col("video_id") == F.lit(""))
    refused = records.where(bad_key).select(
        "*", F.when(F.col("video_id").isNull(), F.lit("null_key"))
        .otherwise(F.lit("empty_key")).alias("reason"))
    order = F.struct(F.col("updated_at").isNull(), "updated_at", "file_path", "first_line")
    loaded = records.where(~bad_key).groupBy("video_id").agg(
        F.min_by(F.struct(*snapshots.SNAPSHOT_FIELDS, "updated_at"), order).alias("r"))
    return loaded.select("video_id", *[F.col(f"r.{c}").alias(c) for c in STORE_COLUMNS[1:]]), \
        refused


def reconcile(stored: DataFrame, valid_distinct: DataFrame) -> DataFrame:
    """Per video in the store or the topic: where it is, how many valid messages it
    has, and whether the stored row equals its first message."""
    topic = valid_distinct.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by(F.struct(*snapshots.SNAPSHOT_FIELDS, "observed_at"), arrival_order())
        .alias("f"))
    s = stored.select("video_id", *[F.col(c).alias(f"s_{c}") for c in STORE_COLUMNS[1:]],
                      F.lit(True).alias("_in_store"))
    joined = s.join(topic, "video_id", "full_outer")
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    in_topic = F.col("messages").isNotNull()
    status = F.when(in_store & in_topic, F.lit("both")) \
        .when(in_store, F.lit("store_only")).otherwise(F.lit("topic_only"))
    same = F.lit(True)
    for c in snapshots.SNAPSHOT_FIELDS:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"f.{c}"))
    same = same & F.col("s_updated_at").eqNullSafe(F.to_date("f.observed_at"))
    return joined.select("video_id", status.alias("status"),
                         F.coalesce(F.col("messages"), F.lit(0)).alias("messages"),
                         F.when(in_store & in_topic, same).alias("matches_first"))
