"""The date-partitioned CSV warehouse: reading, writing and catalog registration.

Files live in ``updated_at=<date>/`` folders (``__HIVE_DEFAULT_PARTITION__`` for a
NULL date) and hold the keyed table's five other columns. Writers and readers use
the shared options in ``schemas``, so every title survives a round trip.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions import csvtext
from vidpulse.schemas import (CSV_MAX_RECORDS_PER_FILE, CSV_READ_OPTIONS, CSV_WRITE_OPTIONS,
                              PARTITION_COLUMN, STORE_COLUMNS, STORE_SCHEMA)
from vidpulse.sources import storage

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WAREHOUSE_TABLE = "video_stats"
PARTITIONS_AT_ONCE = 200  # in one statement


def partition_date(file_path: F.Column) -> F.Column:
    """The ``updated_at`` value encoded in a file's folder name."""
    raw = F.regexp_extract(file_path, r"(?:^|/)updated_at=([^/]*)/", 1)
    return F.when(raw == F.lit(DEFAULT_PARTITION), F.lit(None).cast("date")) \
        .otherwise(raw.try_cast("date"))


def records_from_lines(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Typed warehouse records from a table of physical lines
    (``file_path``, ``line_no``, ``line``), one row per record, repeats kept.

    An empty line outside quotes is a record of NULLs unless ``keep_empty`` is false.

    Lines are hash-partitioned by file once; collapsing landed copies, the
    per-file window and the grouping of lines into records all reuse that
    distribution. A file is one writer task's output, so its size is bounded.
    """
    distinct = lines.repartition("file_path").dropDuplicates(["file_path", "line_no"])
    records = csvtext.assemble_records(csvtext.record_starts(distinct))
    if not keep_empty:
        records = records.where("record != ''")
    fields = records.select("file_path", "first_line",
                            csvtext.record_fields(F.col("record")).alias("_f"))
    f = F.col("_f")
    return fields.select(
        "file_path", "first_line",
        F.get(f, 0).alias("video_id"), F.get(f, 1).alias("title"),
        csvtext.decimal_integer(F.get(f, 2)).alias("views"),
        csvtext.decimal_integer(F.get(f, 3)).alias("comments"),
        csvtext.decimal_integer(F.get(f, 4)).alias("likes"),
        partition_date(F.col("file_path")).alias("updated_at"))


def write_partitions(store_rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write keyed-table rows as headerless CSV, one folder per ``updated_at``.

    ``overwrite`` replaces only the dates present in ``store_rows`` (dynamic
    partition overwrite); ``append`` adds files. Rows are range-partitioned by
    date and id first, so a date with many rows is split over several tasks while
    each task writes few dates, and file sizes stay bounded.
    """
    spark = store_rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = store_rows.select(*STORE_COLUMNS).repartitionByRange(n, PARTITION_COLUMN, "video_id")
    (laid_out.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", CSV_MAX_RECORDS_PER_FILE)
     .options(**CSV_WRITE_OPTIONS)
     .partitionBy(PARTITION_COLUMN)
     .csv(path))


def read_partitions(spark: SparkSession, path: str, with_file: bool = False,
                    with_size: bool = False) -> DataFrame:
    """Read a warehouse folder with the shared options; the date comes from folders.

    On request with each record's ``file_path`` and that file's ``file_size``.
    """
    df = (spark.read.schema(STORE_SCHEMA).options(**CSV_READ_OPTIONS)
          .option("basePath", path).csv(path))
    extra = [F.col(f"_metadata.{name}").alias(name)
             for name, wanted in (("file_path", with_file), ("file_size", with_size)) if wanted]
    return df.select(*STORE_COLUMNS, *extra)


def replace_flat_export(store_rows: DataFrame, path: str) -> None:
    """Write keyed-table rows as headerless CSV with all columns, for tools that can't read date folders.

    The files are complete before they take the place of an earlier export, which stays beside
    them as ``<path>-replaced-*``.
    """
    path, mark = path.rstrip("/"), uuid.uuid4().hex[:12]
    (store_rows.select(*STORE_COLUMNS).write.options(**CSV_WRITE_OPTIONS)
     .option("maxRecordsPerFile", CSV_MAX_RECORDS_PER_FILE).csv(f"{path}-new-{mark}"))
    fs, to_path = storage.file_system(store_rows.sparkSession, path)
    if fs.exists(to_path(path)) and not fs.rename(to_path(path), to_path(f"{path}-replaced-{mark}")):
        raise OSError(f"can't move {path}")
    if not fs.rename(to_path(f"{path}-new-{mark}"), to_path(path)):
        raise OSError(f"can't write {path}")


def read_flat_export(spark: SparkSession, path: str) -> DataFrame:
    """Read what ``replace_flat_export`` wrote."""
    return spark.read.schema(STORE_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def _sql_literal(text: str) -> str:
    escaped = text.encode("utf-16-be").hex()
    return "'" + "".join(f"\\u{escaped[i:i + 4]}" for i in range(0, len(escaped), 4)) + "'"


def _sql_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def restore_files(lines: DataFrame, root: str) -> None:
    """Write each landed file again: its lines in order, at its path below ``root``.

    ``lines`` has ``file_path``, ``line_no`` and ``line``; copies of a line count once. Spark writes every
    file in one task, into a folder of its own, and only complete files are moved to their
    paths. Existing files there are kept, so the paths must be new.
    """
    spark = lines.sparkSession
    staging = f"{root.rstrip('/')}/_restoring-{uuid.uuid4().hex[:12]}"
    order = ["file_path", "line_no"]
    # A fixed number of tasks: files take time to open, however small they are.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartition(n, "file_path").dropDuplicates(order).sortWithinPartitions(*order)
     .select("file_path", "line").write.partitionBy("file_path").text(staging))
    fs, path = storage.file_system(spark, staging)
    made = set()
    for status in fs.globStatus(path(f"{staging}/file_path=*/part-*")) or []:
        name = unquote(status.getPath().getParent().getName().removeprefix("file_path="))
        target = path(f"{root.rstrip('/')}/{name}")
        if str(target.getParent()) not in made:
            fs.mkdirs(target.getParent())
            made.add(str(target.getParent()))
        if not fs.rename(status.getPath(), target):
            raise FileExistsError(f"can't write {target}")
    fs.delete(path(staging), True)


def read_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Records of the CSV files in date folders below ``<root>/<folder>``, with ``file_path``
    relative to ``root``."""
    _, path = storage.file_system(spark, root)
    below = path(root).toUri().getPath().rstrip("/") + "/"
    records = read_partitions(spark, f"{root.rstrip('/')}/{folder}", with_file=True)
    relative = F.substring_index("file_path", below, -1)
    return records.select(relative.alias("file_path"), *STORE_COLUMNS)


def record_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that two tables with the same columns don't hold equally often, and ``surplus``:
    how many more of them ``left`` has (negative: ``right``)."""
    both = left.withColumn("_n", F.lit(1)).unionByName(right.withColumn("_n", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("_n").alias("surplus")).where("surplus != 0")


def register_table(spark: SparkSession, database: str, path: str,
                   table: str = WAREHOUSE_TABLE) -> str:
    """Create the database if missing, make it current, and register an external CSV
    table over ``path``, partitioned by ``updated_at``, with the partitions found there.

    A table that was registered over another folder is registered anew.
    """
    db = _sql_identifier(database)
    fs, to_path = storage.file_system(spark, path)
    folder = fs.makeQualified(to_path(path))
    fs.mkdirs(folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.catalog.setCurrentDatabase(database)
    name = f"{db}.{_sql_identifier(table)}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        if to_path(table_location(spark, name)).toUri().getPath() != folder.toUri().getPath():
            spark.sql(f"DROP TABLE {name}")  # an external table's files stay
    columns = ", ".join(f"{_sql_identifier(f.name)} {f.dataType.simpleString()}"
                        for f in STORE_SCHEMA.fields)
    options = ", ".join(f"{_sql_literal(k)} {_sql_literal(v)}" for k, v in CSV_READ_OPTIONS.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING csv OPTIONS ({options}) "
              f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_sql_literal(path)}")
    sync_partitions(spark, f"{database}.{table}")
    return f"{database}.{table}"


def _registered_partitions(spark: SparkSession, qualified: str) -> set[str]:
    """Folder names of the table's partitions, as the catalog has them."""
    return {row[0].replace(f"{PARTITION_COLUMN}=null", f"{PARTITION_COLUMN}={DEFAULT_PARTITION}")
            for row in spark.sql(f"SHOW PARTITIONS {qualified}").collect()}


def sync_partitions(spark: SparkSession, qualified: str) -> None:
    """Make the catalog's partitions those whose folders the table's folder holds now.

    Takes one listing of the folder and changes only what differs.
    """
    location = table_location(spark, qualified)
    fs, path = storage.file_system(spark, location)
    found = {status.getPath().getName() for status in fs.listStatus(path(location))
             if status.getPath().getName().startswith(f"{PARTITION_COLUMN}=")}
    known = _registered_partitions(spark, qualified)
    for action, names in (("ADD IF NOT EXISTS", found - known), ("DROP IF EXISTS", known - found)):
        values = [name.partition("=")[2] for name in sorted(names)]
        clauses = [f"PARTITION ({PARTITION_COLUMN} = "
                   + ("NULL)" if v == DEFAULT_PARTITION else f"{_sql_literal(v)})") for v in values]
        separator = " " if action.startswith("ADD") else ", "
        for start in range(0, len(clauses), PARTITIONS_AT_ONCE):
            chosen = separator.join(clauses[start:start + PARTITIONS_AT_ONCE])
            spark.sql(f"ALTER TABLE {qualified} {action} {chosen}")
    spark.catalog.refreshTable(qualified)


def table_location(spark: SparkSession, qualified: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"{qualified} has no location")


def publish_partitions(spark: SparkSession, qualified: str, export: DataFrame) -> None:
    """Replace exactly the date partitions present in ``export`` in the table's
    folder, then register any new partitions and refresh cached file listings."""
    write_partitions(export, table_location(spark, qualified), mode="overwrite")
    sync_partitions(spark, qualified)


def storage_details(spark: SparkSession, database: str, table: str = WAREHOUSE_TABLE) -> DataFrame:
    """How and where a registered table is stored, as the catalog has it: one row."""
    qualified = f"{database}.{table}"
    described = {row.col_name: row.data_type for row in spark.sql(
        f"DESCRIBE TABLE EXTENDED {_sql_identifier(database)}.{_sql_identifier(table)}").collect()}
    options = dict(re.findall(r"(\w+)=(.?)(?=[,\]])", described["Storage Properties"]))
    keys = [c.name for c in spark.catalog.listColumns(qualified) if c.isPartition]
    return spark.createDataFrame(
        [(database, table, described["Type"], options["sep"], ",".join(keys), described["Location"],
          len(_registered_partitions(spark, qualified)))],
        "database string, table_name string, table_type string, field_separator string, "
        "partition_column string, location string, partitions bigint")


def describe_columns(spark: SparkSession, qualified: str) -> DataFrame:
    """Columns of a table in order, with types and whether each is a partition key."""
    cols = spark.catalog.listColumns(qualified)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("col_name", T.StringType()),
                           T.StructField("data_type", T.StringType()),
                           T.StructField("is_partition", T.BooleanType())])
    return spark.createDataFrame(rows, schema)

