"""Landed tables, one Parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.functions import messages
from vidpulse.schemas import TOPIC_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Session setting with which a user asks for scans to be dealt out anew.
SCAN_PARTITIONS = "vidpulse.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to the number of partitions that the session asks for.

    A landed table made of a few large row groups scans with few tasks, however slow
    the decoding that follows. Setting ``vidpulse.scan.partitions`` then shuffles the
    raw rows round-robin. Without it, the default, scans stay as they are.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``tables_dir``."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained topic as a batch, with Kafka's columns and declared types."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(
        table_path(tables_dir, "topic_messages")))


def decoded_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed topic row decoded; exact copies are still present."""
    return messages.decode_messages(read_topic(spark, tables_dir))


def valid_messages(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded messages with a usable video id.

    With ``distinct`` the landed copies are collapsed; aggregations that only take
    a first, last, smallest or largest value can skip that shuffle.
    """
    valid = decoded_topic(spark, tables_dir).where("valid")
    if distinct:
        # Copies are identical rows, so filtering first is equivalent and keeps
        # invalid messages out of the shuffle.
        valid = messages.distinct_messages(valid)
    return valid
