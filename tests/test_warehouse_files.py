"""The warehouse as real files: restored, registered, queried by name and merged."""

import glob
import os
from collections import Counter

import duckdb
import pytest

from vidpulse.plans import warehouse as wh
from vidpulse.plans import warehouse_sql
from vidpulse.sources import compaction, warehouse

from tests.conftest import data_root
from tests.oracle import assert_same
from tests.test_warehouse import expected_records

LINES = "file_path string, line_no int, line string"


def counted(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_from_files(spark, scratch, scale):
    tables_dir = os.path.join(data_root(), scale)
    found = counted(wh.warehouse_table_scan_from_files(spark, tables_dir, work=f"{scratch}/w"))
    assert found == Counter((r[0], *r[2:]) for r in expected_records(tables_dir))
    assert spark.read.parquet(f"{scratch}/w/differences").count() == 0
    for path, lines in duckdb.sql(
            "SELECT file_path, string_agg(line || chr(10), '' ORDER BY line_no) FROM (SELECT DISTINCT "
            f"file_path, line_no, line FROM '{tables_dir}/export_lines.parquet') GROUP BY 1").fetchall():
        with open(f"{scratch}/w/files/{path}", encoding="utf-8", newline="") as file:
            assert file.read() == lines


def test_record_differences(spark):
    left = spark.createDataFrame([(1, None)] * 3 + [(2, "a")], "a int, b string")
    right = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "a int, b string")
    assert counted(warehouse.record_differences(left, right)) == Counter([(1, None, 2), (3, "b", -1)])


@pytest.fixture()
def database(spark, scratch):
    current = spark.catalog.currentDatabase()
    name = "sql_" + os.path.basename(scratch).replace("-", "_").lower()
    yield name
    spark.catalog.setCurrentDatabase(current)
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def test_sql_read(spark, medium, database):
    expected = Counter(r[2:] for r in expected_records(medium))
    assert counted(wh.warehouse_sql_read(spark, medium, database=database)) == expected
    per_date = wh.warehouse_sql_read(
        spark, medium, "select updated_at, count(*) from video_stats group by 1", database)
    assert dict(tuple(r) for r in per_date.collect()) == Counter(r[7] for r in expected_records(medium))
    details = wh.warehouse_storage_details(spark, medium, database)
    location = details.first()["location"]
    sql = warehouse_sql.STORAGE_SQL.replace("video_warehouse", database)
    assert_same(details.drop("location"), sql, medium)
    assert glob.glob(location.removeprefix("file:") + "/updated_at=*/*.csv")


def test_table_follows_added_and_removed_partitions(spark, scratch, database):
    schema = "video_id string, title string, views long, comments long, likes long, updated_at date"
    path = f"{scratch}/it's \U0001f600/video_stats"
    first = spark.createDataFrame([("a", "t", 1, 0, 0, None)], schema)
    warehouse.write_partitions(first, path)
    warehouse.register_table(spark, database, path)
    more = spark.sql("SELECT 'b' video_id, 't' title, 2L views, 0L comments, 0L likes, DATE'2024-01-01' updated_at")
    warehouse.write_partitions(more, path, mode="append")
    warehouse.register_table(spark, database, path)
    assert counted(spark.sql("SELECT video_id, updated_at IS NULL FROM video_stats")) == Counter(
        [("a", True), ("b", False)])
    os.rename(f"{path}/updated_at=__HIVE_DEFAULT_PARTITION__", f"{scratch}/gone")
    warehouse.register_table(spark, database, path)
    assert [r.video_id for r in spark.sql("SELECT * FROM video_stats").collect()] == ["b"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compaction_keeps_records(spark, scratch, scale):
    tables_dir = os.path.join(data_root(), scale)
    expected = expected_records(tables_dir)
    report = {r.updated_at: tuple(r)[1:] for r in
              wh.warehouse_compact_files(spark, tables_dir, work=scratch).collect()}
    dates = {r[7] for r in expected}
    assert report == {d: (sum(r[7] == d for r in expected), len({r[0] for r in expected if r[7] == d}), 1)
                      for d in dates}
    path = f"{scratch}/warehouse/video_stats"
    assert counted(warehouse.read_partitions(spark, path)) == Counter(r[2:] for r in expected)
    again = {r.updated_at: r.files_after for r in compaction.merge_files(spark, path).collect()}
    assert set(again.values()) == {1}
    assert len(glob.glob(f"{path}/_merged-*")) == 1  # nothing left to merge


def test_large_dates_keep_several_files(spark, scratch):
    lines = [(f"t/updated_at=2024-01-01/{f}.csv", n, f"v{n},same title,1,2,3")
             for f in range(20) for n in range(50)]
    warehouse.restore_files(spark.createDataFrame(lines, LINES), scratch)
    size = sum(os.path.getsize(name) for name in glob.glob(f"{scratch}/t/updated_at=*/*.csv"))
    (row,) = compaction.merge_files(spark, f"{scratch}/t", size // 5).collect()
    assert (row.records, row.files_before) == (1000, 20) and 1 < row.files_after <= 11


@pytest.mark.parametrize("renames", [0, 1, 2, 3])
def test_interrupted_replacement_is_finished(spark, scratch, monkeypatch, renames):
    rows = [(f"t/updated_at=2024-01-0{d}/{f}.csv", 1, f"v{f},t,1,2,3") for d in (1, 2) for f in (1, 2)]
    warehouse.restore_files(spark.createDataFrame(rows, LINES), scratch)
    expected = counted(warehouse.read_partitions(spark, f"{scratch}/t"))
    real = compaction.storage.file_system

    class Interrupted:
        """A file system that fails after some renames."""

        def __init__(self, fs):
            self.fs, self.left = fs, renames

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, source, target):
            if not self.left:
                raise OSError("the storage is away")
            self.left -= 1
            return self.fs.rename(source, target)

    def failing(spark, location):
        fs, path = real(spark, location)
        return Interrupted(fs), path

    monkeypatch.setattr(compaction.storage, "file_system", failing)
    with pytest.raises(OSError, match="away"):
        compaction.merge_files(spark, f"{scratch}/t")
    monkeypatch.setattr(compaction.storage, "file_system", real)
    compaction.finish_replacing(spark, f"{scratch}/t")
    assert counted(warehouse.read_partitions(spark, f"{scratch}/t")) == expected
    assert {r.files_after for r in compaction.merge_files(spark, f"{scratch}/t").collect()} == {1}
