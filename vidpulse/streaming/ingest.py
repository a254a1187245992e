"""Streaming ingest of the topic into the keyed table, with its side sinks.

Each micro-batch is decoded once and feeds every sink of the batch:

* the keyed table gets the batch's first valid message of each video that it doesn't hold
  yet, with its place in arrival order. Only a message that arrived earlier but landed
  later is added for a known video; reading the table takes the earliest. So the result
  doesn't depend on how the topic was cut into batches, and a replayed batch adds nothing;
* invalid messages go to a rejects table with their reason;
* optionally, every decoded row goes to a log (kept as Parquet and, on request,
  printed untruncated), without the copies of messages from earlier batches.

A failing write fails the batch, so the query stops and resumes from its
checkpoint instead of dropping rows.
"""

from __future__ import annotations

import json

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions import messages
from vidpulse.operators import snapshots
from vidpulse.schemas import DECODED_COLUMNS, STORE_COLUMNS, STORE_SCHEMA
from vidpulse.streaming.batches import BatchFolders, path_exists, run_until_caught_up, run_within
from vidpulse.streaming.ledger import MESSAGE_ID, MessageLedger, not_yet_kept

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("value", T.BinaryType()),
])

DECODED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("video_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("views", T.LongType()), T.StructField("comments", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("valid", T.BooleanType()),
])


ARRIVAL_FIELDS = [f for f in DECODED_SCHEMA if f.name in ("arrived_at", "partition", "offset",
                                                         "topic")]


class KeyedStore:
    """The keyed table as seed rows plus one folder of first messages per batch."""

    def __init__(self, root: str):
        self.folders = BatchFolders(f"{root.rstrip('/')}/rows",
                                    T.StructType(STORE_SCHEMA.fields + ARRIVAL_FIELDS))
        self.rejects = BatchFolders(f"{root.rstrip('/')}/rejects", REJECT_SCHEMA)

    def seed_once(self, stored: DataFrame) -> None:
        spark = stored.sparkSession
        if not path_exists(spark, f"{self.folders.root}/batch=-1/_SUCCESS"):
            missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ARRIVAL_FIELDS]
            self.folders.seed(stored.select(*STORE_COLUMNS, *missing))

    def insert_first_snapshots(self, decoded: DataFrame, batch_id: int) -> None:
        spark = decoded.sparkSession
        candidates = snapshots.first_snapshots(decoded.where("valid"), with_arrival=True)
        kept = self.folders.read(spark, before=batch_id)
        self.folders.write(not_yet_kept(candidates, kept, ["video_id"]), batch_id)

    def write_rejects(self, decoded: DataFrame, batch_id: int) -> None:
        rejected = messages.distinct_messages(decoded.where(~F.col("valid")))
        self.rejects.write(rejected.select(
            "topic", "partition", "offset", "arrived_at",
            F.col("reject_reason").alias("reason"), "value"), batch_id)

    def added(self, spark: SparkSession) -> DataFrame:
        """Each video's first message of those that came with the stream."""
        rows = self.folders.read(spark).where("batch >= 0")
        return rows.groupBy("video_id").agg(F.min_by(
            F.struct(*STORE_COLUMNS, "topic", "partition"), messages.arrival_order()).alias("row")) \
            .select("row.*")

    def table(self, spark: SparkSession) -> DataFrame:
        seeded = self.folders.read(spark, before=0)
        return seeded.select(*STORE_COLUMNS).unionByName(self.added(spark).select(*STORE_COLUMNS))

    def rejected(self, spark: SparkSession) -> DataFrame:
        return self.rejects.read(spark).drop("batch").dropDuplicates(MESSAGE_ID)


def decode_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch of topic rows decoded, landed copies collapsed."""
    return messages.distinct_messages(messages.decode_messages(batch))


def ingest_topic(topic: DataFrame, stored: DataFrame | None, root: str, checkpoint: str,
                 log_root: str | None = None, echo: bool = False, target=None) -> KeyedStore:
    """Stream ``topic`` into the keyed table until caught up.

    By default the keyed table lives under ``root``; ``stored`` is the table before
    the first run, written once, and later runs resume from ``checkpoint``. A
    ``target`` with ``insert_first_snapshots(decoded, batch_id)`` (for example a
    ``sources.external.JdbcKeyedStore``) receives the inserts instead. Rejected
    messages are always kept under ``root``. With ``log_root`` every message is
    also kept there (and printed untruncated when ``echo``).
    """
    store = KeyedStore(root)
    if target is None and stored is not None:
        store.seed_once(stored)
    inserts = target if target is not None else store
    log = BatchFolders(log_root, DECODED_SCHEMA) if log_root else None
    ledger = MessageLedger(f"{root.rstrip('/')}/messages")

    def each(batch: DataFrame, batch_id: int) -> None:
        # Copies of a message change neither the first snapshots nor the rejects, which are
        # few. So all messages are only shuffled to find copies if every one is logged.
        decoded = (messages.decode_messages(batch) if log is None else decode_batch(batch)) \
            .withColumn("value", F.when(~F.col("valid"), F.col("value"))).persist()
        try:
            inserts.insert_first_snapshots(decoded, batch_id)
            store.write_rejects(decoded, batch_id)
            if log is not None:
                rows = ledger.first_seen(decoded, batch_id).select(*DECODED_COLUMNS)
                log.write(rows, batch_id)
                # The printed form of the batch: one untruncated JSON line per row,
                # written by the executors rather than collected on the driver.
                rows.select(F.to_json(F.struct(*DECODED_COLUMNS),
                                      {"ignoreNullFields": "false"}).alias("value")) \
                    .write.mode("overwrite").text(f"{log_root}_printed/batch={batch_id}")
                if echo:
                    rows.show(n=max(rows.count(), 1), truncate=False)
        finally:
            decoded.unpersist()

    run_until_caught_up(topic.writeStream.foreachBatch(each), checkpoint)
    return store


def ingest_within(topic: DataFrame, stored: DataFrame, root: str, checkpoint: str,
                  seconds: float) -> bool:
    """Stream ``topic`` into the keyed table under ``root`` for a limited time.

    The next call with the same folders goes on where this one stopped. Returns whether the
    topic was read to its end. ``ingest_progress`` tells how far all runs have come.
    """
    store = KeyedStore(root)
    store.seed_once(stored)
    ledger = MessageLedger(f"{root.rstrip('/')}/messages")

    def each(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_batch(batch).persist()
        try:
            store.insert_first_snapshots(decoded, batch_id)
            store.write_rejects(decoded, batch_id)
            ledger.first_seen(decoded, batch_id)
        finally:
            decoded.unpersist()

    return run_within(topic, each, checkpoint, seconds)


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition, over all runs of ``ingest_within``: where to read on, how many
    messages were read and rejected, and how many videos they added to the keyed table."""
    added = KeyedStore(root).added(spark).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("added"))
    progress = MessageLedger(f"{root.rstrip('/')}/messages").progress(spark)
    return progress.join(added, ["topic", "partition"], "left").select(
        *progress.columns, F.coalesce("added", F.lit(0)).alias("added"))


class JsonLinesConnection:
    """An example external store reachable from the workers: one JSON-lines file per
    partition and batch, written through one open stream (the connection).

    ``folder`` is a path or address on any storage that pyarrow can write, such as HDFS or an
    object store. A batch that runs again replaces its files.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._stream = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        storage, path = fs.FileSystem.from_uri(self.folder)
        storage.create_dir(path, recursive=True)
        self._stream = storage.open_output_stream(
            f"{path}/part-{partition_id:05d}-batch-{epoch_id}.jsonl")
        return True

    def process(self, row) -> None:
        record = row.asDict()
        if record.get("observed_at") is not None:
            record["observed_at"] = record["observed_at"].isoformat()
        self._stream.write((json.dumps(record, ensure_ascii=False) + "\n").encode())

    def close(self, error) -> None:
        if self._stream is not None:
            self._stream.close()
        if error is not None:
            raise error


CALLBACK_COLUMNS = ["topic", "partition", "offset", "video_id", "title", "views", "comments",
                    "likes", "observed_at"]


def deliver_valid_rows(topic: DataFrame, writer, checkpoint: str) -> None:
    """Hand every valid decoded row to ``writer`` (``open``/``process``/``close``)
    on the workers, one connection per partition and batch, until caught up."""
    decoded = messages.decode_messages(topic).where("valid").select(*CALLBACK_COLUMNS)
    run_until_caught_up(decoded.writeStream.foreach(writer), checkpoint)


def read_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a ``JsonLinesConnection`` received, repeats collapsed."""
    schema = ("topic string, partition int, offset bigint, video_id string, title string, "
              "views bigint, comments bigint, likes bigint, observed_at string")
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"{folder} is missing: the workers must write to a shared folder")
    rows = spark.read.schema(schema).json(folder)
    return rows.dropDuplicates(["topic", "partition", "offset"]).select(
        *CALLBACK_COLUMNS[:-1], F.col("observed_at").try_cast("timestamp_ntz").alias("observed_at"))
