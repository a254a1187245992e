import pytest
from pyspark.sql import functions as F

from vidpulse.operators import crawl, graph
from vidpulse.plans import crawl_reports as cr
from vidpulse.plans import crawl_sql as sql

from tests.oracle import assert_same, duckdb_rows

CASES = [
    ("playlist_pages_scan", cr.playlist_pages_scan, sql.PLAYLIST_SCAN_SQL),
    ("page_chain_order", cr.page_chain_order, sql.PAGE_CHAIN_SQL),
    ("video_details_fetch", cr.video_details_fetch, sql.VIDEO_DETAILS_SQL),
    ("collect_video_snapshots", cr.collect_video_snapshots, sql.COLLECT_SQL),
    ("playlist_run_totals", cr.playlist_run_totals, sql.RUN_TOTALS_SQL),
    ("playlist_membership_changes", cr.playlist_membership_changes, sql.MEMBERSHIP_SQL),
    ("playlist_crawl_health", cr.playlist_crawl_health, sql.CRAWL_HEALTH_SQL),
    ("missing_video_details", cr.missing_video_details, sql.MISSING_DETAILS_SQL),
    ("gone_videos", cr.gone_videos, sql.GONE_VIDEOS_SQL),
    ("hidden_counters_report", cr.hidden_counters_report, sql.HIDDEN_COUNTERS_SQL),
    ("channel_daily_views", cr.channel_daily_views, sql.CHANNEL_DAILY_SQL),
    ("api_error_summary", cr.api_error_summary, sql.API_ERRORS_SQL),
    ("missed_playlist_crawls", cr.missed_playlist_crawls, sql.MISSED_CRAWLS_SQL),
    ("paced_detail_requests", cr.paced_detail_requests, sql.PACED_REQUESTS_SQL),
    ("playlist_daily_views", cr.playlist_daily_views, sql.PLAYLIST_DAILY_VIEWS_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, medium, name, job, reference):
    n = assert_same(job(spark, medium), reference, medium)
    assert n > 0


def _union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_overlap_components_match_union_find(spark, medium):
    got = {r.playlist_id: (r.component, r.size)
           for r in cr.playlist_overlap_components(spark, medium).collect()}
    _, rows = duckdb_rows(sql.PLAYLIST_SCAN_SQL, medium)
    by_video = {}
    for r in rows:
        by_video.setdefault(r[4], set()).add(r[1])
    pairs = [(p, p) for ps in by_video.values() for p in ps]
    pairs += [(min(ps), p) for ps in by_video.values() for p in ps]
    assert got == _union_find_components(pairs)


def test_components_on_a_long_path(spark):
    # A path of 300 nodes in shuffled labels needs many label-propagation rounds
    # but few star contractions.
    import random
    rnd = random.Random(3)
    labels = [f"n{i:04d}" for i in range(300)]
    rnd.shuffle(labels)
    edges = spark.createDataFrame(list(zip(labels, labels[1:])), "u string, v string")
    comps = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert set(comps) == set(labels)
    assert set(comps.values()) == {min(labels)}


def test_chain_positions_long_chain_and_cycle(spark):
    n = 1000
    nodes = spark.range(n).select(F.col("id").alias("node"))
    succ = spark.range(n - 1).select(F.col("id").alias("node"), (F.col("id") + 1).alias("next"))
    # add a cycle back to node 10 from the last node
    succ = succ.unionByName(spark.createDataFrame([(n - 1, 10)], "node long, next long"))
    roots = spark.createDataFrame([(0,)], "node long")
    got = {r.node: r.pos for r in graph.chain_positions(nodes, succ, roots, n).collect()}
    assert got == {i: i for i in range(n)}


def test_video_details_edge_cases(spark):
    # Made-up API bodies for the test.
    rows = [
        (1, 1, "a", None, 200, '{"items": [{"id": "a", "snippet": {"title": "T"}, '
                               '"statistics": {"viewCount": "12", "likeCount": ""}}]}'),
        (2, 1, "b", None, 200, '{"items": [{"id": "b", "snippet": {}}]}'),
        (3, 1, "c", None, 403, '{"error": {"code": 403}}'),
        (4, 1, "d", None, 200, '{"items": []}'),
        (5, 1, "e", None, 200, '{"items": [{"id": "", "snippet": {}, "statistics": {}}, '
                               '{"id": "E", "snippet": {"publishedAt": "2025-01-25T00:00:00Z"}, '
                               '"statistics": {"viewCount": "99999999999999999999"}}]}'),
    ]
    landed = spark.createDataFrame(rows, "request_id long, run_id long, video_id string, "
                                         "page_token string, http_status int, body string") \
        .withColumn("fetched_at", F.current_timestamp())
    got = {(r.request_id, r.position): r
           for r in crawl.video_details(crawl.video_items(landed)).collect()}
    assert set(got) == {(1, 0), (5, 1)}
    a = got[(1, 0)]
    assert (a.views, a.likes, a.comments, a.title) == (12, None, 0, "T")
    e = got[(5, 1)]
    assert e.views is None and e.likes == 0
    assert e.published_at is not None


def test_scan_and_fetch_record_side_outputs(spark, medium, scratch):
    cr.playlist_pages_scan(spark, medium, side_outputs=f"{scratch}/scan").count()
    cr.video_details_fetch(spark, medium, side_outputs=f"{scratch}/fetch").count()
    broken = spark.read.parquet(f"{scratch}/scan/broken_crawls")
    assert broken.columns == ["run_id", "playlist_id", "pages", "missing_token", "statuses"]
    assert broken.count() > 0
    failed = spark.read.parquet(f"{scratch}/fetch/failed_requests")
    assert failed.where("http_status = 200").count() <= failed.count()
    assert failed.count() > 0
    quarantined = spark.read.parquet(f"{scratch}/fetch/quarantined_items")
    assert quarantined.where("accepted").count() == 0
