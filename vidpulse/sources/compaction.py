"""Merge the many small files that appends leave in the warehouse's date folders.

The merged files are written and compared with the old ones before anything changes. Then
each date's folder is replaced by two renames: the old one moves into a hidden folder beside
it, the new one takes its place. Both folders are complete at any time. Should a run end
between the two renames, ``finish_replacing`` completes what it began; every run starts with
that. Old files are never deleted here; the hidden ``_replaced-*`` folders can be removed
once nobody needs them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators.graph import materialize
from vidpulse.schemas import CSV_WRITE_OPTIONS, PARTITION_COLUMN, STORE_COLUMNS
from vidpulse.sources import storage, warehouse

TARGET_BYTES = 128 * 1024 * 1024
NEW, OLD = "_merged-", "_replaced-"
READY = "_checked"  # marks a folder of merged files that may replace the old ones


def _date_files(spark: SparkSession, path: str) -> DataFrame:
    """Per date: its records, files and bytes."""
    rows = warehouse.read_partitions(spark, path, with_file=True, with_size=True)
    files = rows.groupBy(PARTITION_COLUMN, "file_path").agg(
        F.count(F.lit(1)).alias("records"), F.max("file_size").alias("size"))
    return files.groupBy(PARTITION_COLUMN).agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("size"))


def finish_replacing(spark: SparkSession, path: str) -> None:
    """Put merged files that were already checked in the place of the old ones."""
    fs, to_path = storage.file_system(spark, path)
    for mark in fs.globStatus(to_path(f"{path}/{NEW}*/{READY}")) or []:
        merged = mark.getPath().getParent()
        old = to_path(f"{path}/{merged.getName().replace(NEW, OLD, 1)}")
        fs.mkdirs(old)
        for status in fs.listStatus(merged):
            name = status.getPath().getName()
            if not name.startswith(f"{PARTITION_COLUMN}="):
                continue
            current = to_path(f"{path}/{name}")
            if fs.exists(current) and not fs.rename(current, to_path(f"{old}/{name}")):
                raise OSError(f"can't move {current}")
            if not fs.rename(status.getPath(), current):
                raise OSError(f"can't move {status.getPath()}")


def merge_files(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite each date of the warehouse folder ``path`` into as few files as its size needs.

    A date of at most ``target_bytes`` gets one file, a larger one a file for each
    ``target_bytes`` or part of it. Dates that have no more files than that stay as they are.
    Returns ``updated_at``, ``records``, ``files_before`` and ``files_after``.
    """
    path = path.rstrip("/")
    finish_replacing(spark, path)
    before = materialize(_date_files(spark, path).withColumn(
        "wanted", F.greatest(F.lit(1), F.ceil(F.col("size") / target_bytes))))
    crowded = before.where("files > wanted").select(F.col(PARTITION_COLUMN).alias("_date"), "wanted")
    if not crowded.isEmpty():
        records = warehouse.read_partitions(spark, path, with_file=True) \
            .join(crowded, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_date")))
        # Copies of a record in different files are dealt to different slices.
        part = F.pmod(F.xxhash64("file_path", *STORE_COLUMNS), "wanted")
        merged = f"{path}/{NEW}{uuid.uuid4().hex[:12]}"
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (records.withColumn("_part", part).repartition(n, PARTITION_COLUMN, "_part")
         .select(*STORE_COLUMNS).write.options(**CSV_WRITE_OPTIONS)
         .partitionBy(PARTITION_COLUMN).csv(merged))
        written = warehouse.read_partitions(spark, merged)
        if not warehouse.record_differences(records.select(*STORE_COLUMNS), written).isEmpty():
            raise ValueError(f"the merged files in {merged} don't hold the same records")
        fs, to_path = storage.file_system(spark, path)
        fs.create(to_path(f"{merged}/{READY}")).close()
        finish_replacing(spark, path)
    after = _date_files(spark, path)
    files = before.select(F.col(PARTITION_COLUMN).alias("_date"), F.col("files").alias("files_before"))
    return after.join(files, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_date"))).select(
        PARTITION_COLUMN, "records", "files_before", F.col("files").alias("files_after"))
