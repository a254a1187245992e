"""Jobs over all places that hold a video's counters. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import records
from vidpulse.operators.graph import materialize
from vidpulse.plans import crawl_reports, warehouse
from vidpulse.session import new_work_dir
from vidpulse.sources import purging, storage, tables
from vidpulse.sources.warehouse import record_differences


def counter_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """All readings of every video's counters, kept as a Parquet table by day in ``path``.

    Only days whose readings differ from the table's are written, so a second run over the
    same data writes nothing. Days that the sources no longer hold stay in the table.
    """
    path = path or new_work_dir(spark, "counter_history")
    history = materialize(records.counter_history(
        crawl_reports.video_snapshots(spark, tables_dir), tables.valid_messages(spark, tables_dir),
        warehouse.stored_rows(spark, tables_dir), warehouse.exported_records(spark, tables_dir)))
    fs, to_path = storage.file_system(spark, path)

    def table() -> DataFrame:
        return spark.read.schema(history.schema).parquet(path).select(*history.columns)

    changed = history
    if fs.exists(to_path(path)):
        days = record_differences(history, table()).select(F.col("day").alias("_day")).distinct()
        changed = materialize(history.join(days, F.col("day").eqNullSafe(F.col("_day")), "left_semi"))
    if not changed.isEmpty():
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (changed.repartitionByRange(n, "day", "video_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return table() if fs.exists(to_path(path)) else history


def store_warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video: whether it is stored, how many warehouse records it has, and how many agree."""
    return records.reconcile_warehouse(warehouse.stored_rows(spark, tables_dir),
                                       warehouse.exported_records(spark, tables_dir))


def purge_gone_videos(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Remove videos that were taken down from the keyed table, the warehouse and the topic.

    The results are new tables below ``work``, which must be a new folder: ``video_stats``,
    ``topic`` and ``warehouse``. The landed tables stay as they are, so a run that failed is
    repeated with another folder. Returns what was removed of each gone video.
    """
    work = work or new_work_dir(spark, "purge")
    gone = materialize(crawl_reports.gone_videos(spark, tables_dir).select("video_id", "gone_since"))
    stored = warehouse.stored_rows(spark, tables_dir)
    purging.write_table_without(stored, gone, f"{work}/video_stats")
    warehouse.land_warehouse(spark, tables_dir, f"{work}/warehouse")
    exported = purging.purge_partitions(spark, f"{work}/warehouse", gone)
    topic = tables.read_topic(spark, tables_dir)
    links = materialize(purging.message_links(topic, gone))
    purging.write_topic_without(topic, links, f"{work}/topic")
    report = gone
    for name, rows in (("stored_rows", stored), ("warehouse_records", exported), ("messages", links)):
        counts = rows.groupBy("video_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "video_id", "left")
    return report.na.fill(0)
