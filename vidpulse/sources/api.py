"""Collecting raw API responses with Spark, landed in the same shape as the tables
the rest of the library reads (``playlist_pages`` and ``video_pages``).

Work is spread two ways: a Python data source with one input partition per
playlist follows that playlist's page tokens (pages of one playlist are
sequential), and a ``mapInPandas`` step fetches video details for the distinct
ids of a run, one client per task. Every response is landed as it came, with its
status and fetch time, so a retried task only repeats requests and transforms can
be rerun without calling the API again.

The transport is pluggable: any picklable object with
``get(resource, params) -> (status, body)``. ``HttpTransport`` calls a JSON web API
at a configured base URL.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vidpulse.schemas import PLAYLIST_PAGES_SCHEMA, VIDEO_PAGES_SCHEMA

# Statuses after which the same request is tried again.
RETRYABLE = {500, 502, 503, 504}

FETCH_TASKS = 16  # that call the API side by side

# Resource and parameter names of the video API, as it defines them.
PLAYLIST_ITEMS = "playlistItems"
VIDEOS = "videos"


class HttpTransport:
    """GET ``<base_url>/<resource>?<params>&key=<api_key>`` and return (status, text).

    ``requests_per_second`` holds for all ``tasks`` that fetch side by side together.
    """

    def __init__(self, base_url: str, api_key: str, timeout: float = 30.0,
                 requests_per_second: float | None = None, tasks: int = FETCH_TASKS):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout = timeout
        self.pause = tasks / requests_per_second if requests_per_second else 0.0

    def get(self, resource: str, params: dict[str, str]) -> tuple[int, str]:
        if self.pause:
            time.sleep(self.pause)
        query = urllib.parse.urlencode({**params, "key": self.api_key})
        try:
            with urllib.request.urlopen(f"{self.base_url}/{resource}?{query}",
                                        timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def _response_id(*parts: object) -> int:
    digest = hashlib.blake2b("\x1f".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _next_token(body: str) -> str | None:
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    token = doc.get("nextPageToken") if isinstance(doc, dict) else None
    return token if isinstance(token, str) else None


def crawl_playlist(transport, run_id: int, playlist_id: str, max_attempts: int = 3,
                   page_size: int = 50) -> Iterator[tuple]:
    """Land every response of one playlist crawl, following page tokens.

    A retryable status is retried with the same token (each attempt is landed);
    any other error ends the crawl, as does a page without a next token.
    """
    token, page = None, 0
    while True:
        for attempt in range(max_attempts):
            params = {"part": "contentDetails", "playlistId": playlist_id,
                      "maxResults": str(page_size)}
            if token:
                params["pageToken"] = token
            status, body = transport.get(PLAYLIST_ITEMS, params)
            yield (_response_id(run_id, playlist_id, page, attempt), run_id, playlist_id, token,
                   _now(), status, body)
            if status not in RETRYABLE:
                break
        if status != 200:
            return
        token = _next_token(body)
        if token is None:
            return
        page += 1


class _PlaylistReader(DataSourceReader):
    def __init__(self, transport, run_id: int, playlist_ids: list[str], max_attempts: int):
        self.transport = transport
        self.run_id = run_id
        self.playlist_ids = playlist_ids
        self.max_attempts = max_attempts

    def partitions(self):
        return [InputPartition(p) for p in self.playlist_ids]

    def read(self, partition):
        yield from crawl_playlist(self.transport, self.run_id, partition.value,
                                  self.max_attempts)


def playlist_source(transport) -> type[DataSource]:
    """A data source class, bound to ``transport``, reading playlist pages.

    Options: ``run_id`` and ``playlist_ids`` (comma-separated), optionally
    ``max_attempts``. Register it with ``spark.dataSource.register``.
    """

    class PlaylistPagesSource(DataSource):
        @classmethod
        def name(cls):
            return "playlist_pages_api"

        def schema(self):
            return PLAYLIST_PAGES_SCHEMA

        def reader(self, schema):
            ids = [p for p in self.options.get("playlist_ids", "").split(",") if p]
            return _PlaylistReader(transport, int(self.options["run_id"]), ids,
                                   int(self.options.get("max_attempts", "3")))

    return PlaylistPagesSource


def read_playlist_pages(spark: SparkSession, transport, run_id: int,
                        playlist_ids: list[str], max_attempts: int = 3) -> DataFrame:
    """Crawl the given playlists in parallel, one task per playlist."""
    spark.dataSource.register(playlist_source(transport))
    return (spark.read.format("playlist_pages_api")
            .option("run_id", str(run_id)).option("playlist_ids", ",".join(playlist_ids))
            .option("max_attempts", str(max_attempts)).load())


def fetch_video(transport, run_id: int, video_id: str, max_attempts: int = 3,
                request_no: int | None = None) -> Iterator[tuple]:
    """Land every response of one video lookup, following next-page tokens.

    ``request_no`` tells several lookups of one video in a run apart.
    """
    request = (run_id, "video", video_id) if request_no is None else (run_id, "request", request_no)
    token, page = None, 0
    while True:
        for attempt in range(max_attempts):
            params = {"part": "snippet,statistics", "id": video_id}
            if token:
                params["pageToken"] = token
            status, body = transport.get(VIDEOS, params)
            yield (_response_id(*request, page, attempt), run_id, video_id,
                   token, _now(), status, body)
            if status not in RETRYABLE:
                break
        if status != 200:
            return
        token = _next_token(body)
        if token is None:
            return
        page += 1


def fetch_video_pages(ids: DataFrame, transport, run_id: int, max_attempts: int = 3,
                      tasks: int = FETCH_TASKS) -> DataFrame:
    """Land video-detail responses for the distinct ``video_id`` values of ``ids``.

    Ids are de-duplicated and dealt to ``tasks`` tasks by hash, however few they are, then
    each task fetches its ids with one transport.
    """
    distinct = ids.select("video_id").where("video_id IS NOT NULL").distinct()
    columns = VIDEO_PAGES_SCHEMA.fieldNames()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for vid in batch["video_id"]
                    for r in fetch_video(transport, run_id, vid, max_attempts)]
            yield pd.DataFrame(rows, columns=columns)

    return distinct.repartition(tasks, "video_id").mapInPandas(fetch, VIDEO_PAGES_SCHEMA)


class PacedTransport:
    """Holds the calls of one worker to sending times that no other worker uses.

    Time from ``start`` on is cut into slots of ``interval`` seconds. Worker ``w`` of ``workers`` owns
    slot ``w`` and every ``workers``-th one after it, and sends at most one call in each. So all
    workers together keep the interval, also when one starts late, repeats a call or
    follows a further page. Their clocks must agree.
    """

    def __init__(self, transport, start: float, interval: float, worker: int, workers: int):
        self.transport = transport
        self.start = start
        self.interval = interval
        self.workers = workers
        self.slot = worker

    def not_before(self, slot: int) -> None:
        """Leave out the own slots before ``slot``."""
        self.slot += max(0, -(-(slot - self.slot) // self.workers)) * self.workers

    def get(self, resource: str, params: dict[str, str]) -> tuple[int, str]:
        now = time.time()
        self.not_before(math.ceil((now - self.start) / self.interval))
        time.sleep(max(0.0, self.start + self.slot * self.interval - now))
        self.slot += self.workers
        return self.transport.get(resource, params)


def fetch_paced(requests: DataFrame, transport, interval: float, start: float | None = None,
                max_attempts: int = 3, tasks: int = FETCH_TASKS) -> DataFrame:
    """Land the responses to numbered requests, sent at least ``interval`` seconds apart.

    ``requests`` has ``run_id``, ``request_no`` and ``video_id``. Request ``n`` is sent ``n`` intervals after
    ``start`` (seconds since 1970, by default now), or later if its worker isn't ready by then.
    Requests are dealt out in turn, so each worker waits while the others send.
    """
    start = time.time() if start is None else start
    columns = VIDEO_PAGES_SCHEMA.fieldNames()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paced = {}
        for batch in batches:
            rows = []
            for run_id, number, video_id in zip(*(batch[c].tolist() for c in batch), strict=True):
                worker = number % tasks
                if worker not in paced:
                    paced[worker] = PacedTransport(transport, start, interval, worker, tasks)
                paced[worker].not_before(number)
                rows += fetch_video(paced[worker], run_id, video_id, max_attempts, number)
            yield pd.DataFrame(rows, columns=columns)

    worker = F.pmod("request_no", F.lit(tasks))
    return (requests.select("run_id", "request_no", "video_id").repartition(tasks, worker)
            .sortWithinPartitions("request_no").mapInPandas(fetch, VIDEO_PAGES_SCHEMA))


def crawl_playlists(playlists: DataFrame, transport, run_id: int, max_attempts: int = 3,
                    tasks: int = FETCH_TASKS) -> DataFrame:
    """Crawl the active playlists of a registry table, spread over ``tasks`` tasks by id.

    The registry stays distributed: ids are hash-partitioned and each task crawls
    its playlists one after another, so no id list passes through the driver.
    """
    ids = playlists.where("active").select("playlist_id").distinct()
    columns = PLAYLIST_PAGES_SCHEMA.fieldNames()

    def crawl(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for pid in batch["playlist_id"]
                    for r in crawl_playlist(transport, run_id, pid, max_attempts)]
            yield pd.DataFrame(rows, columns=columns)

    return ids.repartition(tasks, "playlist_id").mapInPandas(crawl, PLAYLIST_PAGES_SCHEMA)
