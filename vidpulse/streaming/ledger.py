"""What earlier batches of a stream have already brought.

A landed copy of a message can come in a later batch than the message itself, and a late
file can hold messages older than those already read. Sinks that must take each message
or key once ask here what is new to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions.messages import arrival_order
from vidpulse.streaming.batches import BatchFolders

MESSAGE_ID = ["topic", "partition", "offset"]
_PARTITION_FIELDS = [T.StructField("topic", T.StringType()),
                     T.StructField("partition", T.IntegerType()),
                     T.StructField("offset", T.LongType())]


class MessageLedger:
    """The ids of all messages read so far, each with the batch that brought it first."""

    def __init__(self, root: str):
        self.ids = BatchFolders(f"{root.rstrip('/')}/ids", T.StructType(
            [*_PARTITION_FIELDS, T.StructField("valid", T.BooleanType())]))
        # The highest offset of each topic partition up to a batch.
        self.reached = BatchFolders(f"{root.rstrip('/')}/reached", T.StructType(_PARTITION_FIELDS))

    def first_seen(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """The rows of a batch, without copies, that no earlier batch had.

        Only messages at or below the highest offset that their partition had reached can
        be copies, so ids are looked up only if there are such messages, and only from the
        lowest of them on. Running a batch again gives the same rows.
        """
        spark = decoded.sparkSession
        before = self.reached.of_batch(spark, batch_id - 1)
        new = decoded
        if batch_id > 0:
            top = before.select("topic", "partition", F.col("offset").alias("_top"))
            lowest = decoded.join(top, ["topic", "partition"]).where("offset <= _top") \
                .agg(F.min("offset")).first()[0]
            if lowest is not None:
                known = self.ids.read(spark, before=batch_id).where(F.col("offset") >= lowest)
                new = decoded.join(known.select(*MESSAGE_ID), MESSAGE_ID, "left_anti")
        self.ids.write(new, batch_id)
        self.reached.write(before.unionByName(decoded.select(*MESSAGE_ID))
                           .groupBy("topic", "partition").agg(F.max("offset").alias("offset")),
                           batch_id)
        return new

    def progress(self, spark: SparkSession) -> DataFrame:
        """Per topic partition: the offset to read next, its messages and the rejected ones."""
        return self.ids.read(spark).groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("messages"),
            F.count_if(~F.col("valid")).alias("rejected"))


def not_yet_kept(candidates: DataFrame, kept: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates for whose ``keys`` neither their own message nor an earlier one is kept.

    Both have the columns of the arrival order; rows that are kept without an arrival, such as
    those from before the stream, come before every message.
    """
    earlier = kept.select(*[F.col(k).alias(f"_{k}") for k in keys], arrival_order().alias("_arrival"))
    same = F.lit(True)
    for k in keys:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return candidates.join(earlier, same & (F.col("_arrival") <= arrival_order()), "left_anti")
