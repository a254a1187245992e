"""First-write-wins ingest with the keyed table's key set held in Spark's state store.

``streaming.ingest`` checks each micro-batch's new videos against the keys already
written, which reads the table's id column every batch. Here the set of known
ids lives in the streaming query's state store instead (RocksDB, checkpointed),
seeded once from the stored table: each batch touches only the state of the ids
it contains, so its cost follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from vidpulse.functions import messages
from vidpulse.schemas import STORE_COLUMNS, STORE_SCHEMA
from vidpulse.streaming.batches import BatchFolders, path_exists, run_until_caught_up

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ORDER = ["arrived_at", "partition", "offset", "topic"]


class FirstSnapshotWins(StatefulProcessor):
    """Per video id: emit the earliest-arriving message once, then nothing more."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.seen.update((True,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.seen.exists():
            return
        batch = pd.concat(list(rows), ignore_index=True)
        first = batch.sort_values(_ORDER, kind="stable").head(1)
        self.seen.update((True,))
        yield first[STORE_COLUMNS]

    def close(self) -> None:
        pass


def ingest_with_state(topic: DataFrame, stored: DataFrame, root: str,
                      checkpoint: str) -> DataFrame:
    """Stream ``topic`` into a keyed table under ``root`` until caught up.

    The table is the seed rows (``stored``, written once) plus the rows the
    stateful operator emitted, one folder per batch. Returns the table.
    """
    spark: SparkSession = topic.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    seed = f"{root.rstrip('/')}/seed"
    if not path_exists(spark, f"{seed}/_SUCCESS"):
        stored.select(*STORE_COLUMNS).write.mode("overwrite").parquet(seed)
    valid = messages.decode_messages(topic).where("valid").select(
        *_ORDER, "video_id", "title", "views", "comments", "likes",
        F.to_date("observed_at").alias("updated_at"))
    known = spark.read.schema(STORE_SCHEMA).parquet(seed).select("video_id").groupBy("video_id")
    inserted = valid.groupBy("video_id").transformWithStateInPandas(
        FirstSnapshotWins(), STORE_SCHEMA, "Append", "None", initialState=known)
    rows = BatchFolders(f"{root.rstrip('/')}/rows", STORE_SCHEMA)
    run_until_caught_up(inserted.writeStream.outputMode("append")
                        .foreachBatch(lambda b, i: rows.write(b, i)), checkpoint)
    return spark.read.schema(STORE_SCHEMA).parquet(seed).unionByName(
        rows.read(spark).select(*STORE_COLUMNS))
