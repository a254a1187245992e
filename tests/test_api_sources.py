import json
import time

from pyspark import TaskContext
from pyspark.sql import functions as F

from vidpulse.operators import crawl
from vidpulse.sources import api


class FakeTransport:
    """Serves made-up API pages for the test; no network is involved."""

    def __init__(self):
        self.playlists = {
            ("PL1", None): (200, {"items": [{"contentDetails": {"videoId": "v1"}},
                                             {"contentDetails": {"videoId": "v2"}}],
                                   "nextPageToken": "t1", "pageInfo": {"totalResults": 3}}),
            ("PL1", "t1"): (200, {"items": [{"contentDetails": {"videoId": "v3"}}, {}]}),
            ("PL2", None): (503, {"error": {"code": 503}}),
            ("PL3", None): (403, {"error": {"code": 403}}),
        }
        self.retried = {("PL2", None): (200, {"items": [{"contentDetails": {"videoId": "v1"}}]})}
        self.videos = {
            ("v1", None): (200, {"items": [{"id": "v1", "snippet": {"title": "One"},
                                            "statistics": {"viewCount": "10"}}],
                                 "nextPageToken": "n"}),
            ("v1", "n"): (200, {"items": []}),
            ("v2", None): (404, {"error": {"code": 404}}),
            ("v3", None): (200, {"items": [{"id": "v3", "snippet": {"title": "Three"},
                                            "statistics": {"viewCount": "7", "likeCount": "1"}}]}),
        }
        self.calls = {}

    def get(self, resource, params):
        if resource == "playlistItems":
            key = (params["playlistId"], params.get("pageToken"))
            n = self.calls.get(key, 0)
            self.calls[key] = n + 1
            status, doc = self.retried[key] if n > 0 and key in self.retried else self.playlists[key]
        else:
            status, doc = self.videos[(params["id"], params.get("pageToken"))]
        return status, json.dumps(doc)


def test_crawl_follows_tokens_and_retries():
    rows = list(api.crawl_playlist(FakeTransport(), 7, "PL1"))
    assert [(r[3], r[5]) for r in rows] == [(None, 200), ("t1", 200)]
    rows = list(api.crawl_playlist(FakeTransport(), 7, "PL2"))
    assert [r[5] for r in rows] == [503, 200]
    assert len({r[0] for r in rows}) == 2
    assert [r[5] for r in api.crawl_playlist(FakeTransport(), 7, "PL3")] == [403]


def test_data_source_and_registry_crawl_agree(spark):
    transport = FakeTransport()
    by_source = api.read_playlist_pages(spark, transport, 7, ["PL1", "PL2", "PL3"])
    registry = spark.createDataFrame(
        [("PL1", True), ("PL2", True), ("PL3", True), ("PL9", False)],
        "playlist_id string, active boolean")
    by_table = api.crawl_playlists(registry, transport, 7)
    key = ["fetch_id", "run_id", "playlist_id", "page_token", "http_status", "body"]
    assert sorted(map(tuple, by_source.select(key).collect())) == \
        sorted(map(tuple, by_table.select(key).collect()))
    items = crawl.scanned_items(crawl.page_chain(crawl.parse_playlist_pages(by_source)))
    got = sorted((r.playlist_id, r.page_no, r.position, r.video_id, r.complete)
                 for r in items.collect())
    assert got == [("PL1", 0, 0, "v1", True), ("PL1", 0, 1, "v2", True),
                   ("PL1", 1, 0, "v3", True), ("PL2", 0, 0, "v1", True)]


def test_video_fetch_lands_every_response(spark):
    ids = spark.createDataFrame([("v1",), ("v2",), ("v3",), ("v1",), (None,)], "video_id string")
    landed = api.fetch_video_pages(ids, FakeTransport(), 7)
    statuses = sorted(((r.video_id, r.page_token, r.http_status) for r in landed.collect()),
                      key=lambda t: (t[0], t[1] or ""))
    assert statuses == [("v1", None, 200), ("v1", "n", 200), ("v2", None, 404), ("v3", None, 200)]
    details = crawl.video_details(crawl.video_items(landed))
    got = sorted((r.video_id, r.title, r.views, r.likes, r.comments) for r in details.collect())
    assert got == [("v1", "One", 10, 0, 0), ("v3", "Three", 7, 1, 0)]
    failed = crawl.failed_video_requests(landed).select("video_id", "http_status").collect()
    assert [tuple(r) for r in failed] == [("v2", 404)]
    assert landed.where(F.col("fetched_at").isNull()).count() == 0


def test_land_crawl_feeds_collection(spark, scratch):
    from vidpulse.plans import daily_refresh
    registry = spark.createDataFrame([("PL1", True), ("PL2", True), ("PL3", True)],
                                     "playlist_id string, active boolean")
    pages, videos = daily_refresh.land_crawl(spark, registry, FakeTransport(), 7, scratch)
    assert pages.count() == 5
    got = sorted((r.video_id, r.http_status) for r in videos.where("page_token IS NULL").collect())
    assert got == [("v1", 200), ("v2", 404), ("v3", 200)]
    details = crawl.video_details(crawl.video_items(videos))
    items = crawl.scanned_items(crawl.page_chain(crawl.parse_playlist_pages(pages)))
    collected = crawl.collect_snapshots(items, details)
    assert sorted((r.playlist_id, r.video_id, r.views) for r in collected.collect()) == \
        [("PL1", "v1", 10), ("PL1", "v3", 7), ("PL2", "v1", 10)]


class TaskTransport:
    """Answers each request with the number of the task that made it."""

    def get(self, resource, params):
        return 200, json.dumps({"task": TaskContext.get().partitionId()})


def test_several_tasks_fetch(spark):
    ids = spark.range(200).select(F.col("id").cast("string").alias("video_id"))
    playlists = ids.select(F.col("video_id").alias("playlist_id"), F.lit(True).alias("active"))
    for landed in (api.fetch_video_pages(ids, TaskTransport(), 7, tasks=5),
                   api.crawl_playlists(playlists, TaskTransport(), 7, tasks=5)):
        rows = landed.select("body").collect()
        assert len(rows) == 200 and len(set(rows)) == 5


def test_request_rate_is_shared_by_the_tasks():
    assert api.HttpTransport("http://api.invalid", "made-up", requests_per_second=8, tasks=4).pause == 0.5


class ClockTransport:
    """Answers each request with the time at which it was sent; one id always has a second page."""

    def get(self, resource, params):
        more = {"nextPageToken": "p2"} if params["id"] == "v3" and "pageToken" not in params else {}
        return 200, json.dumps({"sent": time.time(), "items": []} | more)


def test_paced_requests_share_one_rate(spark):
    requests = spark.createDataFrame([(7, n, f"v{n % 20}") for n in range(40)],
                                     "run_id long, request_no long, video_id string")
    interval, start = 0.1, time.time() - 0.5  # the first five slots are already gone
    landed = api.fetch_paced(requests, ClockTransport(), interval, start, tasks=6).collect()
    assert len(landed) == 42 and len({r.request_id for r in landed}) == 42
    sent = sorted(json.loads(r.body)["sent"] for r in landed)
    assert min(b - a for a, b in zip(sent, sent[1:], strict=False)) > interval / 2
    # Every request has a slot of its own.
    assert len({int((t - start) / interval + 0.01) for t in sent}) == 42


def test_paced_transport_keeps_to_its_own_slots(monkeypatch):
    clock = [100.0]
    monkeypatch.setattr(api.time, "time", lambda: clock[0])
    monkeypatch.setattr(api.time, "sleep", lambda seconds: clock.__setitem__(0, clock[0] + seconds))

    class Sent:
        def get(self, resource, params):
            return clock[0], ""

    paced = api.PacedTransport(Sent(), 100.0, 5.0, worker=1, workers=4)
    assert [paced.get("", {})[0] for _ in range(2)] == [105.0, 125.0]
    paced.not_before(9)
    assert paced.get("", {})[0] == 145.0
    clock[0] = 171.0  # a slow answer
    assert paced.get("", {})[0] == 185.0


def test_land_crawl_at_a_set_rate(spark, scratch):
    from vidpulse.plans import daily_refresh
    registry = spark.createDataFrame([("PL1", True), ("PL2", True)], "playlist_id string, active boolean")
    _, videos = daily_refresh.land_crawl(spark, registry, FakeTransport(), 7, scratch, interval=0.01)
    # v1 is listed twice, so it is looked up twice.
    assert sorted(r.video_id for r in videos.where("page_token IS NULL").collect()) == ["v1", "v1", "v2", "v3"]
