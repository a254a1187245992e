import os
import re
from collections import Counter

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from vidpulse.plans import warehouse as wh
from vidpulse.sources import warehouse as wsrc

from tests.conftest import data_root


def _parse_file(lines):
    """Character-level reading of one file's lines, as the warehouse format states."""
    records, i = [], 0
    while i < len(lines):
        start, text = lines[i]
        pos, fields = 0, []
        while True:
            if pos < len(text) and text[pos] == '"':
                pos += 1
                buf = []
                while True:
                    if pos >= len(text):
                        if i + 1 >= len(lines):
                            break
                        i += 1
                        text, pos = lines[i][1], 0
                        buf.append("\n")
                        continue
                    ch = text[pos]
                    if ch == "\\" and pos + 1 < len(text) and text[pos + 1] == '"':
                        buf.append('"')
                        pos += 2
                    elif ch == '"':
                        pos += 1
                        break
                    else:
                        buf.append(ch)
                        pos += 1
                fields.append("".join(buf))
                while pos < len(text) and text[pos] != ",":
                    pos += 1
            else:
                j = text.find(",", pos)
                j = len(text) if j < 0 else j
                raw = text[pos:j]
                fields.append(raw if raw != "" else None)
                pos = j
            if pos < len(text) and text[pos] == ",":
                pos += 1
                continue
            break
        records.append((start, fields))
        i += 1
    return records


def _int(v):
    if v is not None and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        if -2**63 <= n < 2**63:
            return n
    return None


def _date(path):
    import datetime as dt
    m = re.search(r"(?:^|/)updated_at=([^/]*)/", path)
    if not m or m.group(1) == "__HIVE_DEFAULT_PARTITION__":
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def expected_records(tables_dir):
    rows = duckdb.sql(f"SELECT DISTINCT file_path, line_no, line FROM "
                      f"read_parquet('{tables_dir}/export_lines.parquet')").fetchall()
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, lines in files.items():
        for start, fields in _parse_file(sorted(lines)):
            fields = fields + [None] * 5
            out.append((f, start, fields[0], fields[1], _int(fields[2]), _int(fields[3]),
                        _int(fields[4]), _date(f)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_scan_matches_character_reader(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    got = Counter(tuple(r) for r in wh.warehouse_table_scan(spark, tables_dir).collect())
    want = Counter(expected_records(tables_dir))
    assert got == want


def test_multiline_and_escapes(spark):
    # Made-up warehouse lines covering quoted line breaks, escapes and empties.
    lines = [("w/updated_at=2024-01-01/a.csv", 1, 'v1,"two'),
             ("w/updated_at=2024-01-01/a.csv", 2, 'lines, and \\"q\\"",1,2,3'),
             ("w/updated_at=2024-01-01/a.csv", 3, 'v2,,5,,x'),
             ("w/updated_at=2024-01-01/a.csv", 4, 'v3,"",1'),
             ("w/updated_at=__HIVE_DEFAULT_PARTITION__/b.csv", 1, ',"a,b"junk,7,8,9,10'),
             ("w/updated_at=2024-01-02/c.csv", 1, 'v4,"open'),
             ("w/updated_at=2024-01-02/c.csv", 2, ''),
             ("w/updated_at=2024-01-02/c.csv", 3, 'still","x"'),
             ("w/updated_at=2024-01-02/c.csv", 4, 'v5,"a\\\\"b",1')]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    got = {(r.file_path[-5:], r.first_line): tuple(r)[2:7]
           for r in wsrc.records_from_lines(df).collect()}
    assert got[("a.csv", 1)] == ("v1", 'two\nlines, and "q"', 1, 2, 3)
    assert got[("a.csv", 3)] == ("v2", None, 5, None, None)
    assert got[("a.csv", 4)] == ("v3", "", 1, None, None)
    assert got[("b.csv", 1)] == (None, "a,b", 7, 8, 9)
    assert got[("c.csv", 1)] == ("v4", "open\n\nstill", None, None, None)
    assert got[("c.csv", 4)] == ("v5", 'a\\"b', 1, None, None)
    assert len(got) == 6


def _stored_rows(tables_dir):
    return duckdb.sql(f"SELECT * FROM read_parquet('{tables_dir}/stored_videos.parquet')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_round_trip_and_rerun(spark, scale, scratch):
    tables_dir = os.path.join(data_root(), scale)
    path = os.path.join(scratch, "video_stats")
    first = Counter(tuple(r) for r in wh.export_store_partitions(spark, tables_dir, path).collect())
    assert first == Counter(_stored_rows(tables_dir))
    again = Counter(tuple(r) for r in wh.export_store_partitions(spark, tables_dir, path).collect())
    assert again == first


def test_export_date_range(spark, medium, scratch):
    import datetime as dt
    path = os.path.join(scratch, "video_stats")
    wh.export_store_partitions(spark, medium, path)
    before = {r.updated_at for r in wsrc.read_partitions(spark, path).collect()}
    got = Counter(tuple(r) for r in wh.export_date_range(spark, medium, path=path).collect())
    lo, hi = dt.date(2025, 6, 1), dt.date(2025, 8, 31)
    want = Counter(r for r in _stored_rows(medium) if r[5] is not None and lo <= r[5] <= hi)
    assert got == want and got
    after = {r.updated_at for r in wsrc.read_partitions(spark, path).collect()}
    assert after == before


def test_range_filter_reaches_the_scan(spark, medium):
    stored = wh.stored_rows(spark, medium).where(
        F.col("updated_at").between(F.lit("2025-06-01").cast("date"),
                                    F.lit("2025-08-31").cast("date")))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters")[1][:300]
    assert "updated_at" in pushed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_replaces_exported_partitions_only(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    got = Counter(tuple(r) for r in wh.warehouse_publish(spark, tables_dir).collect())
    stored = _stored_rows(tables_dir)
    dates = {r[5] for r in stored}
    old = [tuple(r[2:8]) for r in expected_records(tables_dir) if r[7] not in dates]
    assert got == Counter(old) + Counter(stored)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedup_repair(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    got = Counter(tuple(r) for r in wh.warehouse_dedup_repair(spark, tables_dir).collect())
    want = Counter(set(tuple(r[2:8]) for r in expected_records(tables_dir)))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyed_table_load(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    got = {r.video_id: tuple(r) for r in wh.keyed_table_load(spark, tables_dir).collect()}
    best = {}
    for r in expected_records(tables_dir):
        f, line, vid = r[0], r[1], r[2]
        if not vid:
            continue
        key = (r[7] is None, r[7] or "", f, line)
        if vid not in best or key < best[vid][0]:
            best[vid] = (key, (vid, r[3], r[4], r[5], r[6], r[7]))
    assert got == {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partition_counts(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    got = {r.updated_at: (r.records, r.videos, r.files)
           for r in wh.warehouse_partition_counts(spark, tables_dir).collect()}
    want = {}
    for r in expected_records(tables_dir):
        want.setdefault(r[7], []).append(r)
    assert got == {d: (len(rs), len({x[2] for x in rs if x[2] is not None}),
                       len({x[0] for x in rs})) for d, rs in want.items()}


def test_catalog_jobs(spark, medium):
    listed = [tuple(r) for r in wh.warehouse_database(spark, medium, "wh_test").collect()]
    assert listed == [("wh_test", "video_stats", True)]
    again = [tuple(r) for r in wh.warehouse_database(spark, medium, "wh_test").collect()]
    assert again == listed
    cols = [tuple(r) for r in wh.describe_table(spark, medium, "wh_test").collect()]
    assert cols == [(1, "video_id", "string", False), (2, "title", "string", False),
                    (3, "views", "bigint", False), (4, "comments", "bigint", False),
                    (5, "likes", "bigint", False), (6, "updated_at", "date", True)]


def test_table_preview(spark, medium):
    got = [tuple(r) for r in wh.table_preview(spark, medium).collect()]
    recs = expected_records(medium)
    recs.sort(key=lambda r: ((r[2] or "").encode(), r[2] is not None, r[7] is None,
                             r[7] or "", r[0], r[1]))
    assert len(got) == 20
    assert got == [(r[2], r[3], r[4], r[5], r[6], r[7], r[0]) for r in recs[:20]]



@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.text(alphabet='a",\\ 1', max_size=12), min_size=1, max_size=8),
                min_size=1, max_size=4))
def test_line_reader_matches_character_reader_on_generated_lines(spark, files):
    # Made-up file contents: arbitrary lines over quotes, backslashes and commas.
    rows = [(f"w/updated_at=2024-01-0{i % 9 + 1}/f{i}.csv", n + 1, line)
            for i, lines in enumerate(files) for n, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    got = Counter((r.file_path, r.first_line, r.video_id, r.title, r.views)
                  for r in wsrc.records_from_lines(df).collect())
    want = Counter()
    for i, lines in enumerate(files):
        path = f"w/updated_at=2024-01-0{i % 9 + 1}/f{i}.csv"
        for start, fields in _parse_file([(n + 1, line) for n, line in enumerate(lines)]):
            fields = fields + [None] * 5
            want[(path, start, fields[0], fields[1], _int(fields[2]))] += 1
    assert got == want


def test_registration_follows_the_folder(spark, scratch):
    from vidpulse.sources import warehouse

    current = spark.catalog.currentDatabase()
    database = "moved_" + os.path.basename(scratch).replace("-", "_").lower()
    schema = "video_id string, title string, views long, comments long, likes long, updated_at date"
    try:
        for n in (1, 2):
            row = spark.createDataFrame([(f"v{n}", "t", n, 0, 0, None)], schema)
            warehouse.write_partitions(row, f"{scratch}/{n}", mode="overwrite")
            warehouse.register_table(spark, database, f"{scratch}/{n}")
            assert spark.catalog.currentDatabase() == database
            assert [r["video_id"] for r in spark.sql("SELECT * FROM video_stats").collect()] == [f"v{n}"]
    finally:
        spark.catalog.setCurrentDatabase(current)
        spark.sql(f"DROP DATABASE {database} CASCADE")
