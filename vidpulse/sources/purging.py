"""Remove videos from the topic, the keyed table and the warehouse's date folders.

The result is compared with what was there before it counts: the rows removed and the rows
left must add up to the old ones, by number and by checksum.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import messages
from vidpulse.operators.graph import materialize
from vidpulse.schemas import CSV_WRITE_OPTIONS, PARTITION_COLUMN, STORE_COLUMNS
from vidpulse.sources import compaction, storage, warehouse

MESSAGE = ["topic", "partition", "offset"]


def checksum(rows: DataFrame) -> tuple[int, int]:
    """Number of rows and sum of their hashes; both add up over parts of a table."""
    # NULLs leave a hash as it is, so their places are hashed too.
    values = [part for c in rows.columns for part in (F.col(c), F.col(c).isNull())]
    found = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*values).cast("decimal(38,0)"))).first()
    return found[0], int(found[1] or 0)


def check_parts(whole: DataFrame, *parts: DataFrame) -> None:
    """Raise an error unless ``parts`` together hold the rows of ``whole``."""
    sums = [checksum(part.select(*whole.columns)) for part in parts]
    if checksum(whole) != tuple(map(sum, zip(*sums, strict=True))):
        raise ValueError("rows were lost or changed")


def message_links(topic: DataFrame, videos: DataFrame) -> DataFrame:
    """The messages that name one of ``videos`` in their key or their value, and which.

    Copies of a message count once; one that names two videos gives two rows.
    """
    named = topic.join(videos.select("video_id", F.encode("video_id", "UTF-8").alias("key")), "key")
    decoded = messages.decode_messages(topic).join(videos.select("video_id"), "video_id")
    return named.select(*MESSAGE, "video_id").unionByName(decoded.select(*MESSAGE, "video_id")).distinct()


def write_topic_without(topic: DataFrame, links: DataFrame, path: str) -> None:
    """Write ``topic`` to the new folder ``path`` without the messages of ``links``."""
    gone = links.select(*[F.col(c).alias(f"_{c}") for c in MESSAGE]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MESSAGE]
    topic.join(gone, same, "left_anti").write.parquet(path)
    check_parts(topic, topic.join(gone, same, "left_semi"), topic.sparkSession.read.parquet(path))


def write_table_without(rows: DataFrame, videos: DataFrame, path: str) -> None:
    """Write ``rows`` to the new folder ``path`` without those of ``videos``."""
    ids = videos.select("video_id")
    rows.join(ids, "video_id", "left_anti").write.parquet(path)
    check_parts(rows, rows.join(ids, "video_id", "left_semi"), rows.sparkSession.read.parquet(path))


def purge_partitions(spark: SparkSession, path: str, videos: DataFrame) -> DataFrame:
    """Rewrite the date folders of the warehouse ``path`` that hold any of ``videos``.

    Other dates are not touched. The new folders take the place of the old ones as in
    ``compaction``: a run that fails can be repeated, and the old files stay in a hidden
    ``_replaced-*`` folder, to be deleted by whoever must be rid of them. Returns the removed
    records.
    """
    path = path.rstrip("/")
    compaction.finish_replacing(spark, path)
    records = warehouse.read_partitions(spark, path)
    removed = materialize(records.join(videos.select("video_id"), "video_id", "left_semi").select(*STORE_COLUMNS))
    dates = removed.select(F.col(PARTITION_COLUMN).alias("_date")).distinct()
    folders = [row[0].isoformat() if row[0] else warehouse.DEFAULT_PARTITION for row in dates.collect()]
    if not folders:
        return removed
    held = records.join(dates, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_date")), "left_semi")
    new = f"{path}/{compaction.NEW}{uuid.uuid4().hex[:12]}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (held.join(videos.select("video_id"), "video_id", "left_anti").select(*STORE_COLUMNS)
     .repartitionByRange(n, PARTITION_COLUMN, "video_id")
     .write.options(**CSV_WRITE_OPTIONS).partitionBy(PARTITION_COLUMN).csv(new))
    fs, to_path = storage.file_system(spark, path)
    for folder in folders:  # a date without any record left gets an empty folder
        fs.mkdirs(to_path(f"{new}/{PARTITION_COLUMN}={folder}"))
    check_parts(held, removed, warehouse.read_partitions(spark, new))
    fs.create(to_path(f"{new}/{compaction.READY}")).close()
    compaction.finish_replacing(spark, path)
    return removed
