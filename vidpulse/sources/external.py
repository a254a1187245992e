"""Reading and writing the deployed systems: a Kafka topic and a relational keyed
table over JDBC. These use Spark's own Kafka and JDBC connectors, which must be on
the classpath (and a JDBC driver for the database)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import snapshots
from vidpulse.schemas import STORE_COLUMNS


def read_topic_range(spark: SparkSession, kafka_options: dict[str, str],
                     starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """The retained topic between two offsets as a batch, with Kafka's columns."""
    return (spark.read.format("kafka").option("startingOffsets", starting)
            .option("endingOffsets", ending).options(**kafka_options).load())


def write_topic(messages: DataFrame, kafka_options: dict[str, str]) -> None:
    """Send ``key``/``value`` rows to a topic (``topic`` in the options). The write
    returns once every producer task has flushed."""
    messages.select("key", "value").write.format("kafka").options(**kafka_options).save()


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None,
                    custom_schema: str | None = None) -> DataFrame:
    """A database table read in parallel ranges of ``partition_column``.

    Without a partition column the read is one task; with one, Spark issues
    ``num_partitions`` range queries between ``lower`` and ``upper``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .options(**properties)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


class JdbcKeyedStore:
    """The keyed table in a database, filled from streaming micro-batches.

    Each batch inserts only keys the table does not hold yet, in batched
    statements from a bounded number of connections. A database error fails the
    batch, so the stream stops and resumes from its checkpoint without losing
    rows; a replayed batch finds its keys present and inserts nothing.
    """

    def __init__(self, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10_000, connections: int = 8):
        self.url, self.table, self.properties = url, table, properties
        self.batch_size, self.connections = batch_size, connections

    def keys(self, spark: SparkSession) -> DataFrame:
        return read_jdbc_table(spark, self.url, f"(SELECT video_id FROM {self.table}) k",
                               self.properties)

    def insert_first_snapshots(self, decoded: DataFrame, batch_id: int) -> None:
        candidates = snapshots.first_snapshots(decoded.where("valid"))
        new = candidates.join(self.keys(decoded.sparkSession), "video_id", "left_anti")
        (new.select(*STORE_COLUMNS).coalesce(self.connections).write.format("jdbc")
         .option("url", self.url).option("dbtable", self.table)
         .option("batchsize", str(self.batch_size)).options(**self.properties)
         .mode("append").save())

    def table_rows(self, spark: SparkSession) -> DataFrame:
        return read_jdbc_table(spark, self.url, self.table, self.properties) \
            .select(*[F.col(c) for c in STORE_COLUMNS])
