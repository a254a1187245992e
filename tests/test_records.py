import datetime
import os
from collections import Counter

import pyarrow as pa
import pytest

from vidpulse.operators import records
from vidpulse.plans import records as jobs
from vidpulse.plans import records_sql as sql
from vidpulse.plans import warehouse
from vidpulse.schemas import STORE_COLUMNS, STORE_SCHEMA
from vidpulse.sources import purging
from vidpulse.sources.warehouse import read_partitions, write_partitions

from tests.conftest import data_root
from tests.oracle import assert_same
from tests.test_warehouse import expected_records

RECORD_TYPES = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.date32()]


def exported(folder):
    """The warehouse's records by the character-level reader."""
    columns = list(zip(*(row[2:] for row in expected_records(folder)), strict=True))
    return {"warehouse_records": pa.table([pa.array(c, t) for c, t in zip(columns, RECORD_TYPES, strict=True)],
                                          names=STORE_COLUMNS)}


def rows(df):
    return Counter(tuple(row) for row in df.collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", [
    (jobs.counter_history, sql.HISTORY_SQL),
    (jobs.store_warehouse_reconciliation, sql.RECONCILE_SQL),
    (jobs.purge_gone_videos, sql.PURGE_SQL),
], ids=["history", "reconciliation", "purge"])
def test_matches_reference(spark, job, reference, tables):
    folder = os.path.join(data_root(), tables)
    assert assert_same(job(spark, folder), reference, folder, extra_views=exported(folder)) > 0


def test_history_is_written_once(spark, small, scratch):
    def files():
        return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
                for d, _, names in os.walk(f"{scratch}/history") for f in names}

    first = rows(jobs.counter_history(spark, small, f"{scratch}/history"))
    written = files()
    assert rows(jobs.counter_history(spark, small, f"{scratch}/history")) == first
    assert files() == written and any("day=" in name for name in written)


def test_purge_leaves_all_else(spark, medium, scratch):
    gone = {row["video_id"] for row in jobs.purge_gone_videos(spark, medium, f"{scratch}/purge").collect()}
    stored = rows(warehouse.stored_rows(spark, medium))
    assert rows(spark.read.parquet(f"{scratch}/purge/video_stats")) == Counter(
        {row: n for row, n in stored.items() if row[0] not in gone})
    exports = rows(warehouse.exported_records(spark, medium).select(*STORE_COLUMNS))
    left = Counter({row: n for row, n in exports.items() if row[0] not in gone})
    assert rows(read_partitions(spark, f"{scratch}/purge/warehouse")) == left
    topic = spark.read.parquet(f"{scratch}/purge/topic")
    assert topic.where(topic["key"].cast("string").isin(*gone)).isEmpty() and not topic.isEmpty()


def test_purge_rewrites_only_dates_with_the_videos(spark, scratch):
    day, path = datetime.date, f"{scratch}/warehouse"
    kept = [("a", 'x,"\\N', None, 1, 1, day(2026, 1, 1)), ("a", "", 1, 1, 1, None), ("c", None, 1, 1, 1, day(2026, 1, 3)),
            (None, "t", 1, 1, 1, day(2026, 1, 1))]
    gone = [("b", "t", 1, 1, 1, day(2026, 1, 1))] * 2 + [("b", "t", 1, 1, 1, day(2026, 1, 2)), ("b", None, 1, 1, 1, None)]
    write_partitions(spark.createDataFrame(kept + gone, STORE_SCHEMA), path)
    untouched = os.listdir(f"{path}/updated_at=2026-01-03")
    videos = spark.createDataFrame([("b",), ("never stored",)], "video_id string")
    assert rows(purging.purge_partitions(spark, path, videos)) == Counter(gone)
    assert rows(read_partitions(spark, path)) == Counter(kept)
    assert os.listdir(f"{path}/updated_at=2026-01-03") == untouched
    assert purging.purge_partitions(spark, path, videos).isEmpty()


def test_lost_and_changed_rows_are_noticed(spark):
    def table(*found):
        return spark.createDataFrame(found, "a string, b string")

    whole = table(("x", None), ("x", None), (None, "x"))
    purging.check_parts(whole, table(("x", None)), table((None, "x"), ("x", None)))
    for parts in ([table(("x", None))], [table(("x", None), (None, "x"), (None, "x"))]):
        with pytest.raises(ValueError):
            purging.check_parts(whole, *parts)


def test_flat_export_twice(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    expected = rows(warehouse.stored_rows(spark, folder))
    for _ in range(2):
        assert rows(warehouse.export_store_unpartitioned(spark, folder, f"{scratch}/flat")) == expected
    assert not [name for name in os.listdir(f"{scratch}/flat") if os.path.isdir(f"{scratch}/flat/{name}")]


def test_repeated_stored_rows_match_once(spark):
    schema = "video_id string, title string, views long, comments long, likes long, updated_at date"
    stored = spark.createDataFrame([("a", None, 1, 1, 1, None)] * 2 + [("b", "t", 1, 1, 1, None)], schema)
    exports = spark.createDataFrame([("a", None, 1, 1, 1, None)] * 3 + [("a", "", 1, 1, 1, None),
                                                                         ("", "x", 1, 1, 1, None)], schema)
    found = {tuple(row) for row in records.reconcile_warehouse(stored, exports).collect()}
    assert found == {("a", True, 4, 3), ("b", True, 0, 0), ("", False, 1, 0)}
