"""Warehouse jobs: export the keyed table by date, publish it into the warehouse
table, register and describe that table, and repair or audit its partitions.

The landed warehouse is given as its files' physical lines (``export_lines``).
Jobs that change the warehouse first land those records as a real partitioned
CSV table in a fresh work folder, then operate on it with Spark's writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import store
from vidpulse.operators.graph import materialize
from vidpulse.schemas import EXPORT_LINES_SCHEMA, STORE_COLUMNS
from vidpulse.session import new_work_dir
from vidpulse.sources import compaction, tables, warehouse

DEFAULT_DATABASE = "video_warehouse"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(spark.read.schema(EXPORT_LINES_SCHEMA).parquet(
        tables.table_path(tables_dir, "export_lines")))


def exported_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed warehouse's records, repeats included."""
    return warehouse.records_from_lines(_lines(spark, tables_dir))


def stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed keyed table."""
    return store.read_keyed_table(spark, tables.table_path(tables_dir, "stored_videos"))


def land_warehouse(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the landed warehouse records, repeats included, as a CSV table."""
    warehouse.write_partitions(exported_records(spark, tables_dir).select(*STORE_COLUMNS), path,
                               mode="append")


def _registered(spark: SparkSession, tables_dir: str, database: str) -> str:
    """Land the warehouse in a new folder and register it in the place of any earlier one."""
    path = new_work_dir(spark, "warehouse") + "/video_stats"
    land_warehouse(spark, tables_dir, path)
    return warehouse.register_table(spark, database, path)


def warehouse_table_scan(spark: SparkSession, tables_dir: str,
                         database: str = DEFAULT_DATABASE) -> DataFrame:
    """The warehouse folder read as typed CSV records, date from each folder.

    The folder's partitions are registered first, so that the table's name gives the same
    records in SQL, there without the place in the files.
    """
    records = materialize(exported_records(spark, tables_dir))
    path = new_work_dir(spark, "warehouse") + "/video_stats"
    warehouse.write_partitions(records, path, mode="append")
    warehouse.register_table(spark, database, path)
    return records


def warehouse_sql_read(spark: SparkSession, tables_dir: str, query: str = "select * from video_stats",
                       database: str = DEFAULT_DATABASE) -> DataFrame:
    """The result of any SQL query; it finds the warehouse table as ``video_stats``."""
    _registered(spark, tables_dir, database)
    return spark.sql(query)


def warehouse_storage_details(spark: SparkSession, tables_dir: str,
                              database: str = DEFAULT_DATABASE) -> DataFrame:
    """How and where the warehouse table is stored: kind, separator, folder, partitions."""
    _registered(spark, tables_dir, database)
    return warehouse.storage_details(spark, database)


def warehouse_table_scan_from_files(spark: SparkSession, tables_dir: str,
                                    work: str | None = None) -> DataFrame:
    """The warehouse read by Spark from real CSV files, restored line by line.

    Records that differ from the line-level reading are reported in ``<work>/differences``,
    with how many more of them the files hold. There should be none, unless a file has text
    between a closing quote and the next comma, which Spark keeps.
    """
    work = work or new_work_dir(spark, "restored")
    lines = _lines(spark, tables_dir)
    warehouse.restore_files(lines, f"{work}/files")
    found = warehouse.read_files(spark, f"{work}/files", "warehouse/video_stats")
    # Lines that are empty outside quotes are records only in the line-level reading.
    expected = warehouse.records_from_lines(lines, keep_empty=False).select(*found.columns)
    warehouse.record_differences(found, expected).write.parquet(f"{work}/differences")
    return found


def warehouse_compact_files(spark: SparkSession, tables_dir: str,
                            target: int = compaction.TARGET_BYTES,
                            work: str | None = None) -> DataFrame:
    """Merge each date's files up to ``target`` bytes; per date, its records and files."""
    work = work or new_work_dir(spark, "compacted")
    warehouse.restore_files(_lines(spark, tables_dir), work)
    return compaction.merge_files(spark, f"{work}/warehouse/video_stats", target)


def export_store_partitions(spark: SparkSession, tables_dir: str,
                            path: str | None = None) -> DataFrame:
    """Export the whole keyed table as CSV by ``updated_at`` and read it back.

    Each exported date's folder is replaced, so running the export again gives
    the same rows rather than a second copy.
    """
    path = path or new_work_dir(spark, "export") + "/video_stats"
    warehouse.write_partitions(stored_rows(spark, tables_dir), path, mode="overwrite")
    return warehouse.read_partitions(spark, path)


def export_store_unpartitioned(spark: SparkSession, tables_dir: str,
                               path: str | None = None) -> DataFrame:
    """Export the whole keyed table as CSV into one folder, the date as a column, and read it back."""
    path = path or new_work_dir(spark, "flat_export")
    warehouse.replace_flat_export(stored_rows(spark, tables_dir), path)
    return warehouse.read_flat_export(spark, path)


def export_date_range(spark: SparkSession, tables_dir: str, start: str = "2025-06-01",
                      end: str = "2025-08-31", path: str | None = None) -> DataFrame:
    """Export the keyed-table rows with ``updated_at`` in ``[start, end]`` only.

    The range filter reaches the Parquet scan; only the dates in range are
    overwritten, and the written partitions are read back with pruning.
    """
    path = path or new_work_dir(spark, "export") + "/video_stats"
    in_range = F.col("updated_at").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    warehouse.write_partitions(stored_rows(spark, tables_dir).where(in_range), path, mode="overwrite")
    return warehouse.read_partitions(spark, path).where(in_range)


def warehouse_publish(spark: SparkSession, tables_dir: str,
                      database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish a fresh export of the keyed table into the warehouse table.

    Date partitions present in the export are replaced; the others keep their
    records. New partitions are registered in the catalog.
    """
    qualified = _registered(spark, tables_dir, database)
    warehouse.publish_partitions(spark, qualified, stored_rows(spark, tables_dir))
    return spark.table(qualified).select(*STORE_COLUMNS)


def warehouse_database(spark: SparkSession, tables_dir: str,
                       database: str = DEFAULT_DATABASE) -> DataFrame:
    """Create the database if missing, register ``video_stats`` over the warehouse
    folder and list the database's tables."""
    _registered(spark, tables_dir, database)
    found = spark.catalog.listTables(database)
    rows = [(database, t.name, t.tableType == "EXTERNAL") for t in found if not t.isTemporary]
    return spark.createDataFrame(rows, "database string, table_name string, is_external boolean")


def describe_table(spark: SparkSession, tables_dir: str,
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Columns, types and partition key of the table registered over the warehouse folder."""
    return warehouse.describe_columns(spark, _registered(spark, tables_dir, database))


def table_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` warehouse records in a fixed order, titles untruncated."""
    ordered = exported_records(spark, tables_dir).orderBy(
        F.col("video_id").asc(), F.col("updated_at").asc_nulls_last(),
        F.col("file_path").asc(), F.col("first_line").asc())
    return ordered.limit(n).select(*STORE_COLUMNS, "file_path")


def warehouse_dedup_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite each partition that holds repeated records so every distinct record
    appears once; partitions without repeats are not touched."""
    path = new_work_dir(spark, "warehouse") + "/video_stats"
    land_warehouse(spark, tables_dir, path)
    current = warehouse.read_partitions(spark, path)
    repeated = current.groupBy(*STORE_COLUMNS).count().where(F.col("count") > 1) \
        .select("updated_at").distinct()
    affected = current.join(repeated, current["updated_at"].eqNullSafe(repeated["updated_at"]),
                            "left_semi")
    repaired = affected.distinct().checkpoint(eager=True)
    warehouse.write_partitions(repaired, path, mode="overwrite")
    return warehouse.read_partitions(spark, path)


def warehouse_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date partition: records, distinct videos and files."""
    return exported_records(spark, tables_dir).groupBy("updated_at").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("video_id").alias("videos"),
        F.countDistinct("file_path").alias("files"))


def keyed_table_load(spark: SparkSession, tables_dir: str,
                     path: str | None = None) -> DataFrame:
    """Rebuild the keyed table from the warehouse with a checked load.

    Records with a NULL or empty id go to a rejects table; per id the record with
    the earliest date (NULL last), then smallest file and line, is kept.
    """
    path = path or new_work_dir(spark, "keyed_load")
    loaded, refused = store.checked_load(exported_records(spark, tables_dir))
    refused.write.mode("overwrite").parquet(f"{path}/rejects")
    loaded.write.mode("overwrite").parquet(f"{path}/video_stats")
    return spark.read.parquet(f"{path}/video_stats")
