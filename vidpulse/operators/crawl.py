"""Landed API responses into crawls, items and video snapshots, and crawl reports.

A crawl is one poller run over one playlist, ``(run_id, playlist_id)``. Its pages
form a chain: page 0 has no token and each next page is the one requested with
the previous page's ``nextPageToken``. When several successful responses share a
token (a retried request), the earliest wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import pages, timecols
from vidpulse.operators import graph, sequence

CRAWL = ["run_id", "playlist_id"]


def parse_playlist_pages(landed: DataFrame) -> DataFrame:
    """One row per distinct response with its parsed parts.

    Adds ``ok`` (status 200 and a JSON object with an ``items`` array),
    ``next_token``, ``total_results`` and ``items`` (``array<variant>``).
    """
    distinct = landed.dropDuplicates(["fetch_id"])
    v = pages.parse_body(F.col("body"))
    staged = distinct.select("*", v.alias("_v"))
    items = pages.json_array(F.col("_v"), "$.items")
    return staged.select(
        "fetch_id", "run_id", "playlist_id", "page_token", "fetched_at", "http_status",
        ((F.col("http_status") == 200) & items.isNotNull()).alias("ok"),
        pages.json_string(F.col("_v"), "$.nextPageToken").alias("next_token"),
        pages.json_bigint(F.col("_v"), "$.pageInfo.totalResults").alias("total_results"),
        items.alias("items"),
    )


def chosen_pages(parsed: DataFrame) -> DataFrame:
    """The successful page chosen for each (crawl, token): earliest, then lowest id.

    The token of page 0 is NULL, which grouping keeps as its own group.
    """
    ok = parsed.where("ok")
    best = ok.groupBy(*CRAWL, "page_token").agg(
        F.min(F.struct("fetched_at", "fetch_id")).alias("_best"))
    picked = best.select(F.col("_best.fetch_id").alias("fetch_id"))
    return ok.join(picked.hint("merge"), "fetch_id", "left_semi")


def page_chain(parsed: DataFrame) -> DataFrame:
    """Every distinct successful page with its place in its crawl's chain.

    ``page_no`` is NULL for pages not reached from page 0 or not chosen among
    pages sharing a token. Chains of any length are ranked by pointer doubling.
    """
    ok = parsed.where("ok")
    # The chain needs only each page's identity and tokens; materialize that once
    # so the JSON bodies are not parsed again for every use below.
    slim = graph.materialize(parsed.where("ok").select(
        "fetch_id", "run_id", "playlist_id", "page_token", "next_token", "fetched_at", "ok"))
    chosen = chosen_pages(slim)
    links = (chosen.alias("a")
             .join(chosen.alias("b").hint("merge"),
                   (F.col("a.run_id") == F.col("b.run_id"))
                   & (F.col("a.playlist_id") == F.col("b.playlist_id"))
                   & (F.col("a.next_token") == F.col("b.page_token")))
             .select(F.col("a.fetch_id").alias("node"), F.col("b.fetch_id").alias("next")))
    roots = chosen.where(F.col("page_token").isNull()).select(F.col("fetch_id").alias("node"))
    longest = chosen.groupBy(*CRAWL).count().agg(F.max("count")).first()[0] or 0
    positions = graph.chain_positions(chosen.select(F.col("fetch_id").alias("node")), links,
                                      roots, int(longest))
    ranked = ok.join(positions.select(F.col("node").alias("fetch_id"),
                                      F.col("pos").alias("page_no")).hint("merge"),
                     "fetch_id", "left")
    return ranked


def crawl_outcomes(chain: DataFrame) -> DataFrame:
    """Per crawl with a page 0: pages chained and whether the chain reached its end."""
    chained = chain.where(F.col("page_no").isNotNull())
    return chained.groupBy(*CRAWL).agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.max_by(F.col("next_token").isNull(), F.col("page_no")).alias("complete"),
        F.max_by("next_token", "page_no").alias("missing_token"),
        F.min_by("total_results", "page_no").alias("expected"),
        F.min_by("fetched_at", "page_no").alias("first_fetched_at"))


def playlist_items(chain: DataFrame) -> DataFrame:
    """All elements of chained pages, with their video id when it is a string."""
    chained = chain.where(F.col("page_no").isNotNull())
    exploded = chained.select(*CRAWL, "fetch_id", "page_no", "fetched_at",
                              F.posexplode("items").alias("position", "_item"))
    return exploded.select(
        *CRAWL, "fetch_id", "page_no", F.col("position").cast("int").alias("position"),
        pages.json_string(F.col("_item"), "$.contentDetails.videoId").alias("video_id"),
        "fetched_at")


def scanned_items(chain: DataFrame) -> DataFrame:
    """Items of every crawl's chain in order, with the crawl's completeness."""
    items = playlist_items(chain).where(F.col("video_id").isNotNull())
    outcome = crawl_outcomes(chain).select(*CRAWL, "complete")
    return items.join(outcome, CRAWL).select(
        "run_id", "playlist_id", F.col("page_no").cast("int").alias("page_no"), "position",
        "video_id", "fetched_at", "complete")


def quarantined_items(chain: DataFrame) -> DataFrame:
    """Elements of chained pages that carry no video id."""
    return playlist_items(chain).where(F.col("video_id").isNull())


def broken_crawls(chain: DataFrame, parsed: DataFrame) -> DataFrame:
    """Crawls whose chain stopped at a token with no successful response, with the
    statuses returned for that token."""
    outcome = crawl_outcomes(chain).where(~F.col("complete"))
    tried = parsed.where(~F.col("ok")).select(*CRAWL, F.col("page_token").alias("missing_token"),
                                              "http_status", "fetch_id")
    return outcome.join(tried, [*CRAWL, "missing_token"], "left").groupBy(
        *CRAWL, "pages", "missing_token").agg(F.collect_set("http_status").alias("statuses"))


def video_items(landed: DataFrame) -> DataFrame:
    """Every element of successful video-detail responses, parsed.

    ``accepted`` is true when the element has a non-empty string id and object
    ``snippet`` and ``statistics``; the ``*_hidden`` flags mark absent counters.
    """
    # The parsed body leaves through a one-row generator. Filters on its items then stay
    # above, instead of parsing every body again.
    v = F.explode(F.array(pages.parse_body(F.col("body"))))
    staged = landed.select("request_id", "run_id", F.col("video_id").alias("requested_id"),
                           "page_token", "fetched_at", "http_status", v.alias("_v"))
    items = pages.json_array(F.col("_v"), "$.items")
    ok = staged.where((F.col("http_status") == 200) & items.isNotNull()) \
        .select("*", F.posexplode(items).alias("position", "_item"))
    it = F.col("_item")
    element_id = pages.json_string(it, "$.id")
    accepted = (F.coalesce(element_id != F.lit(""), F.lit(False))
                & pages.is_object(it, "$.snippet") & pages.is_object(it, "$.statistics"))
    return ok.select(
        "request_id", F.col("position").cast("int").alias("position"), "run_id",
        "requested_id", element_id.alias("video_id"),
        pages.json_string(it, "$.snippet.title").alias("title"),
        pages.counter_text(it, "$.statistics.viewCount").alias("views"),
        pages.counter_text(it, "$.statistics.likeCount").alias("likes"),
        pages.counter_text(it, "$.statistics.commentCount").alias("comments"),
        pages.json_string(it, "$.snippet.channelId").alias("channel_id"),
        pages.iso_instant(pages.json_string(it, "$.snippet.publishedAt")).alias("published_at"),
        F.col("fetched_at").alias("observed_at"),
        accepted.alias("accepted"),
        (~pages.is_present(it, "$.statistics.viewCount")).alias("views_hidden"),
        (~pages.is_present(it, "$.statistics.likeCount")).alias("likes_hidden"),
        (~pages.is_present(it, "$.statistics.commentCount")).alias("comments_hidden"),
    )


DETAIL_COLUMNS = ["request_id", "position", "run_id", "video_id", "title", "views", "likes",
                  "comments", "channel_id", "published_at", "observed_at"]


def video_details(items: DataFrame) -> DataFrame:
    """Accepted video items: one snapshot per returned element."""
    return items.where("accepted").select(*DETAIL_COLUMNS)


def failed_video_requests(landed: DataFrame) -> DataFrame:
    """Video-detail requests that returned no usable page, with their status."""
    v = pages.parse_body(F.col("body"))
    usable = (F.col("http_status") == 200) & pages.json_array(v, "$.items").isNotNull()
    return landed.where(~usable).select("request_id", "run_id", "video_id", "page_token",
                                        "fetched_at", "http_status")


def run_snapshots(details: DataFrame) -> DataFrame:
    """The snapshot chosen per (run, video): latest observation, then highest
    request id, then lowest position."""
    order = F.struct("observed_at", "request_id", (-F.col("position")).alias("neg_position"))
    best = details.groupBy("run_id", "video_id").agg(
        F.max_by(F.struct("title", "views", "comments", "likes", "observed_at"), order)
        .alias("s"))
    return best.select("run_id", "video_id", "s.title", "s.views", "s.comments", "s.likes",
                       "s.observed_at")


def collect_snapshots(items: DataFrame, details: DataFrame) -> DataFrame:
    """One snapshot row per listed item that has a snapshot from the same run.

    Both sides grow with the crawl, so neither is broadcast through the driver.
    """
    chosen = run_snapshots(details).hint("merge")
    return items.join(chosen, ["run_id", "video_id"]).select(
        "run_id", "playlist_id", "page_no", "position", "video_id", "title", "views",
        "comments", "likes", "observed_at")


def playlist_run_totals(collected: DataFrame) -> DataFrame:
    """Per crawl: distinct videos, their summed counters and the first observation."""
    per_video = collected.groupBy(*CRAWL, "video_id").agg(
        F.first("views").alias("views"), F.first("likes").alias("likes"),
        F.first("comments").alias("comments"), F.min("observed_at").alias("observed_at"))
    return per_video.groupBy(*CRAWL).agg(
        F.min("observed_at").alias("crawled_at"), F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"))


def membership_changes(items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Videos added to or removed from a playlist between consecutive complete crawls.

    Complete crawls of a playlist are ordered by the fetch time of page 0, then
    run id; a crawl's set is its distinct video ids (possibly empty).
    """
    crawls = outcomes.where("complete").select("playlist_id", "run_id",
                                               F.col("first_fetched_at").alias("started_at"))
    members = items.select("playlist_id", "run_id", "video_id").distinct() \
        .join(crawls.select("playlist_id", "run_id"), ["playlist_id", "run_id"], "left_semi")
    w = Window.partitionBy("playlist_id").orderBy("started_at", "run_id")
    pairs = crawls.select("playlist_id", "run_id",
                          F.lag("run_id").over(w).alias("previous_run_id")) \
        .where(F.col("previous_run_id").isNotNull())
    current = members.join(pairs, ["playlist_id", "run_id"])
    before = members.select("playlist_id", F.col("run_id").alias("previous_run_id"), "video_id")
    added = current.join(before, ["playlist_id", "previous_run_id", "video_id"], "left_anti") \
        .select("playlist_id", "run_id", "previous_run_id", "video_id",
                F.lit("added").alias("change"))
    earlier = before.join(pairs, ["playlist_id", "previous_run_id"])
    removed = earlier.join(members, ["playlist_id", "run_id", "video_id"], "left_anti") \
        .select("playlist_id", "run_id", "previous_run_id", "video_id",
                F.lit("removed").alias("change"))
    return added.unionByName(removed)


def crawl_health(parsed: DataFrame, chain: DataFrame) -> DataFrame:
    """Per crawl: responses, errors, chained pages, completeness, items, expected."""
    responses = parsed.groupBy(*CRAWL).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).alias("errors"))
    outcome = crawl_outcomes(chain)
    n_items = playlist_items(chain).where(F.col("video_id").isNotNull()) \
        .groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("items"))
    out = responses.join(outcome, CRAWL, "left").join(n_items, CRAWL, "left")
    return out.select(
        *CRAWL, "responses", "errors",
        F.coalesce(F.col("pages"), F.lit(0)).cast("int").alias("pages"),
        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        F.col("expected").cast("bigint").alias("expected"))


def missing_details(items: DataFrame, details: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Listed (run, video) pairs with no accepted snapshot from that run."""
    listed = items.groupBy("run_id", "video_id").agg(F.count(F.lit(1)).alias("items"))
    got = details.select("run_id", "video_id").distinct()
    missing = listed.join(got, ["run_id", "video_id"], "left_anti")
    requests = video_pages.groupBy("run_id", "video_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max_by("http_status", F.struct("fetched_at", "request_id")).alias("last_status"))
    out = missing.join(requests, ["run_id", "video_id"], "left")
    return out.select("run_id", "video_id", "items",
                      F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
                      "last_status")


def gone_videos(video_pages: DataFrame) -> DataFrame:
    """Videos whose lookups turned empty after an earlier successful lookup."""
    v = pages.parse_body(F.col("body"))
    items = pages.json_array(v, "$.items")
    lookups = video_pages.where(F.col("page_token").isNull() & (F.col("http_status") == 200)) \
        .select("video_id", "fetched_at", "request_id", items.alias("_items")) \
        .where(F.col("_items").isNotNull()) \
        .select("video_id", "fetched_at", "request_id",
                (F.size("_items") == 0).alias("empty"))
    order = F.struct("fetched_at", "request_id")
    summary = lookups.groupBy("video_id").agg(
        F.max_by("empty", order).alias("last_empty"),
        F.max(F.when(~F.col("empty"), order)).alias("last_found"))
    gone = summary.where(F.col("last_empty") & F.col("last_found").isNotNull())
    after = lookups.join(gone, "video_id").where(F.col("empty") & (order > F.col("last_found")))
    return after.groupBy("video_id").agg(
        F.first("last_found.fetched_at").alias("last_found_at"),
        F.min("fetched_at").alias("gone_since"),
        F.count(F.lit(1)).alias("empty_lookups"))


def hidden_counters(items: DataFrame) -> DataFrame:
    """Per video: accepted items and how often each counter was left out."""
    acc = items.where("accepted")

    def n(flag: str):
        return F.count(F.when(F.col(flag), F.lit(1))).alias(flag)

    per = acc.groupBy("video_id").agg(F.count(F.lit(1)).alias("snapshots"),
                                      n("views_hidden"), n("likes_hidden"), n("comments_hidden"))
    return per.where((F.col("views_hidden") + F.col("likes_hidden") + F.col("comments_hidden")) > 0)


def channel_daily_views(details: DataFrame) -> DataFrame:
    """Per channel and UTC day: videos observed and their summed latest views."""
    daily = details.groupBy("video_id", timecols.utc_date("observed_at").alias("day")).agg(
        F.max_by(F.struct("channel_id", "views"), F.struct("observed_at", "request_id"))
        .alias("s"))
    return daily.groupBy(F.col("s.channel_id").alias("channel_id"), "day").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("s.views").alias("views"))


def api_error_summary(playlist_pages: DataFrame, video_pages: DataFrame) -> DataFrame:
    """Landed responses per source, UTC day and status, with error bodies counted."""
    def summarize(df: DataFrame, source: str, ident: str) -> DataFrame:
        distinct = df.dropDuplicates([ident])
        v = pages.parse_body(F.col("body"))
        has_error = F.coalesce(pages.is_present(v, "$.error"), F.lit(False))
        return distinct.select(F.lit(source).alias("source"),
                               timecols.utc_date("fetched_at").alias("fetch_date"),
                               "http_status", has_error.alias("_err"))
    both = summarize(playlist_pages, "playlist", "fetch_id").unionByName(
        summarize(video_pages, "video", "request_id"))
    return both.groupBy("source", "fetch_date", "http_status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("_err"), F.lit(1))).alias("error_bodies"))


def discovery_latency(details: DataFrame, valid: DataFrame) -> DataFrame:
    """Hours from each video's publication to its first sighting on the topic."""
    published = details.groupBy("video_id").agg(F.min("published_at").alias("published_at")) \
        .where(F.col("published_at").isNotNull())
    first_seen = valid.groupBy("video_id").agg(
        F.min(F.struct("arrived_at", "partition", "offset", "topic")).alias("f")) \
        .select("video_id", F.col("f.arrived_at").alias("first_seen"))
    out = published.join(first_seen, "video_id")
    return out.select("video_id", "published_at", "first_seen",
                      (timecols.seconds_between(F.col("first_seen"), F.col("published_at"))
                       / F.lit(3600.0)).alias("latency_hours"))


def overlap_components(items: DataFrame) -> DataFrame:
    """Playlists grouped into components linked by shared videos.

    Each video links its playlists to the smallest of them (a star, never all
    pairs), then connected components are found by repeated star contraction.
    """
    listed = items.select("playlist_id", "video_id").distinct()
    hub = listed.groupBy("video_id").agg(F.min("playlist_id").alias("hub"))
    edges = listed.join(hub, "video_id").where(F.col("playlist_id") != F.col("hub")) \
        .select(F.col("playlist_id").alias("u"), F.col("hub").alias("v"))
    comps = graph.connected_components(edges)
    playlists = listed.select("playlist_id").distinct()
    labelled = playlists.join(comps.select(F.col("node").alias("playlist_id"), "component"),
                              "playlist_id", "left") \
        .select("playlist_id", F.coalesce("component", "playlist_id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("playlist_id", "component", "size")


def missed_crawls(playlists: DataFrame, parsed: DataFrame, chain: DataFrame) -> DataFrame:
    """Active playlists, tracked when a run started, that the run did not crawl to
    the end: never requested, no successful first page, or a chain cut short.

    Each tracked playlist is expanded into the UTC dates from its tracking start
    to the last run's date and joined with the runs on that date, an equi-join,
    so no playlist is paired with runs it was not due for.
    """
    runs = parsed.groupBy("run_id").agg(F.min("fetched_at").alias("started_at")) \
        .withColumn("run_date", timecols.utc_date("started_at"))
    first_day = runs.agg(F.min("run_date")).scalar()
    last_day = runs.agg(F.max("run_date")).scalar()
    tracked = playlists.where(F.col("active")).select("playlist_id", "channel_id",
                                                      "tracked_since")
    start = F.greatest(timecols.utc_date("tracked_since"), first_day)
    days = tracked.select("*", F.explode(F.when(start <= last_day, F.sequence(start, last_day)))
                          .alias("run_date"))
    due = days.join(runs, "run_date").where(F.col("tracked_since") <= F.col("started_at"))
    responses = parsed.groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("responses"))
    outcome = crawl_outcomes(chain).select(*CRAWL, "complete")
    joined = due.join(responses, CRAWL, "left").join(outcome, CRAWL, "left")
    status = (F.when(F.col("responses").isNull(), F.lit("not_crawled"))
              .when(F.col("complete").isNull(), F.lit("no_first_page"))
              .when(~F.col("complete"), F.lit("incomplete")))
    return joined.select("run_id", "playlist_id", "channel_id", "started_at",
                         status.alias("status"),
                         F.coalesce(F.col("responses"), F.lit(0)).alias("responses")) \
        .where(F.col("status").isNotNull())


def paced_requests(items: DataFrame, interval: float) -> DataFrame:
    """One detail request per listed item, ``interval`` seconds after the run's previous one.

    Requests are numbered from 0 per run, over all its playlists in order; the first is due
    when the run's first page was fetched.
    """
    rows = sequence.numbered(items, "run_id", ["playlist_id", "page_no", "position"], "request_no")
    starts = items.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    waited = F.round(F.col("request_no") * F.lit(interval * 1e6)).cast("long")
    return rows.join(starts, "run_id").select(
        "run_id", "request_no", "playlist_id", "page_no", "position", "video_id",
        F.timestamp_micros(F.unix_micros("started_at") + waited).alias("due_at"))
