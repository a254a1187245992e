"""Past daily runs are caught up on, whatever interrupts the job."""

import os
from collections import Counter

import pytest

from vidpulse.operators import crawl, graph
from vidpulse.plans import backfill, crawl_sql
from vidpulse.sources import warehouse

from tests.conftest import data_root
from tests.oracle import assert_same, duckdb_rows

FINAL_SQL = crawl_sql.PLAYLIST_CHAIN_CTE + crawl_sql.VIDEO_DETAILS_CTE + """
SELECT * FROM stored_videos UNION ALL
SELECT video_id, title, views, comments, likes,
       CAST(CAST(observed_at AS TIMESTAMP) + INTERVAL 7 HOURS AS DATE)
FROM (SELECT c.* FROM collected c
      JOIN (SELECT run_id, min(fetched_at) AS started_at FROM playlist_pages GROUP BY run_id) USING (run_id)
      QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY started_at, run_id, playlist_id, page_no,
                                                             position) = 1)
WHERE video_id NOT IN (SELECT video_id FROM stored_videos)
"""


def check(spark, tables_dir, work, report):
    assert_same(report, crawl_sql.BACKFILL_SQL, tables_dir)
    assert_same(spark.read.parquet(f"{work}/stored_videos"), FINAL_SQL, tables_dir)
    exported = warehouse.read_partitions(spark, f"{work}/export/video_stats")
    assert_same(exported, FINAL_SQL, tables_dir)
    topic = spark.read.parquet(f"{work}/topic").drop("batch")
    _, collected = duckdb_rows(crawl_sql.COLLECT_SQL, tables_dir)
    assert Counter(r.key.decode() for r in topic.collect()) == Counter(r[4] for r in collected)
    assert topic.dropDuplicates(["partition", "offset"]).count() == len(collected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_and_rerun(spark, scratch, scale):
    tables_dir = os.path.join(data_root(), scale)
    check(spark, tables_dir, scratch, backfill.daily_backfill(spark, tables_dir, scratch))
    steps = len(os.listdir(f"{scratch}/ledger"))
    check(spark, tables_dir, scratch, backfill.daily_backfill(spark, tables_dir, scratch))
    assert len(os.listdir(f"{scratch}/ledger")) == steps


def test_tables_that_grow_are_not_broadcast(spark, capsys):
    rows = spark.range(3).selectExpr(
        "id AS run_id", "'p' AS playlist_id", "0 AS page_no", "0 AS position", "string(id) AS video_id",
        "'t' AS title", "1L AS views", "1L AS comments", "1L AS likes", "timestamp_seconds(id) AS observed_at",
        "id AS request_id")
    items = rows.select("run_id", "playlist_id", "page_no", "position", "video_id")
    collected = crawl.collect_snapshots(items, rows)
    nodes = spark.range(3).toDF("node")
    placed = graph.chain_positions(nodes, nodes.selectExpr("node", "node + 1 AS next"), nodes.where("node = 0"), 3)
    assert collected.count() == placed.count() == 3
    for table in (collected, placed):
        table.explain()
        assert "Broadcast" not in capsys.readouterr().out
