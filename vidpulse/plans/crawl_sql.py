"""Reference SQL (DuckDB dialect) for the crawl reports, used to test the Spark jobs.

Chains are followed with a recursive query, independently of the Spark jobs'
pointer doubling.
"""

from vidpulse.plans.topic_sql import DAILY_COUNTERS_CTE

# Distinct playlist responses, the chosen page per token, and the page chain.
PLAYLIST_CHAIN_CTE = r"""
WITH RECURSIVE pp AS (
    SELECT * FROM (SELECT DISTINCT ON (fetch_id) * FROM playlist_pages)
),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM pp
),
ok AS (
    SELECT fetch_id, run_id, playlist_id, page_token, fetched_at, j,
           CASE WHEN json_type(j, '$.nextPageToken') = 'VARCHAR'
                THEN j ->> '$.nextPageToken' END AS next_token,
           CASE WHEN json_type(j, '$.pageInfo.totalResults') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.pageInfo.totalResults' AS BIGINT) END AS total_results
    FROM parsed WHERE http_status = 200 AND json_type(j, '$.items') = 'ARRAY'
),
chosen AS (
    SELECT * FROM ok
    QUALIFY row_number() OVER (PARTITION BY run_id, playlist_id, page_token
                               ORDER BY fetched_at, fetch_id) = 1
),
walk AS (
    SELECT fetch_id, run_id, playlist_id, next_token, 0 AS page_no
    FROM chosen WHERE page_token IS NULL
    UNION ALL
    SELECT c.fetch_id, c.run_id, c.playlist_id, c.next_token, w.page_no + 1
    FROM walk w JOIN chosen c
      ON c.run_id = w.run_id AND c.playlist_id = w.playlist_id AND c.page_token = w.next_token
    WHERE w.page_no < 100000
),
positions AS (SELECT fetch_id, min(page_no) AS page_no FROM walk GROUP BY 1),
chain AS (
    SELECT o.*, p.page_no FROM ok o LEFT JOIN positions p USING (fetch_id)
),
outcomes AS (
    SELECT run_id, playlist_id, count(*) AS pages,
           arg_max(next_token IS NULL, page_no) AS complete,
           arg_min(fetched_at, page_no) AS first_fetched_at,
           arg_min(total_results, page_no) AS expected
    FROM chain WHERE page_no IS NOT NULL GROUP BY 1, 2
),
elements AS (
    SELECT run_id, playlist_id, page_no, fetched_at, pos AS position,
           json_extract(j, '$.items[' || pos || ']') AS item
    FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.items') AS BIGINT))) AS pos
          FROM chain WHERE page_no IS NOT NULL)
),
all_items AS (
    SELECT run_id, playlist_id, page_no, position, fetched_at,
           CASE WHEN json_type(item, '$.contentDetails.videoId') = 'VARCHAR'
                THEN item ->> '$.contentDetails.videoId' END AS video_id
    FROM elements
),
scan AS (
    SELECT i.run_id, i.playlist_id, CAST(i.page_no AS INTEGER) AS page_no,
           CAST(i.position AS INTEGER) AS position, i.video_id, i.fetched_at, o.complete
    FROM all_items i JOIN outcomes o USING (run_id, playlist_id)
    WHERE i.video_id IS NOT NULL
)
"""

# Accepted video-detail items.
VIDEO_DETAILS_CTE = r"""
, vp AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS vj
    FROM video_pages
),
vitems AS (
    SELECT request_id, run_id, fetched_at, pos AS position,
           json_extract(vj, '$.items[' || pos || ']') AS item
    FROM (SELECT *, unnest(range(CAST(json_array_length(vj, '$.items') AS BIGINT))) AS pos
          FROM vp WHERE http_status = 200 AND json_type(vj, '$.items') = 'ARRAY')
),
items_parsed AS (
    SELECT request_id, CAST(position AS INTEGER) AS position, run_id,
           CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN item ->> '$.id' END AS video_id,
           CASE WHEN json_type(item, '$.snippet.title') = 'VARCHAR'
                THEN item ->> '$.snippet.title' END AS title,
           CASE WHEN json_type(item, '$.statistics.viewCount') IS NULL THEN 0
                WHEN json_type(item, '$.statistics.viewCount') = 'VARCHAR'
                 AND regexp_full_match(item ->> '$.statistics.viewCount', '[0-9]+')
                THEN TRY_CAST(item ->> '$.statistics.viewCount' AS BIGINT) END AS views,
           CASE WHEN json_type(item, '$.statistics.likeCount') IS NULL THEN 0
                WHEN json_type(item, '$.statistics.likeCount') = 'VARCHAR'
                 AND regexp_full_match(item ->> '$.statistics.likeCount', '[0-9]+')
                THEN TRY_CAST(item ->> '$.statistics.likeCount' AS BIGINT) END AS likes,
           CASE WHEN json_type(item, '$.statistics.commentCount') IS NULL THEN 0
                WHEN json_type(item, '$.statistics.commentCount') = 'VARCHAR'
                 AND regexp_full_match(item ->> '$.statistics.commentCount', '[0-9]+')
                THEN TRY_CAST(item ->> '$.statistics.commentCount' AS BIGINT) END AS comments,
           CASE WHEN json_type(item, '$.snippet.channelId') = 'VARCHAR'
                THEN item ->> '$.snippet.channelId' END AS channel_id,
           CASE WHEN json_type(item, '$.snippet.publishedAt') = 'VARCHAR'
                THEN TRY_CAST(item ->> '$.snippet.publishedAt' AS TIMESTAMPTZ) END AS published_at,
           fetched_at AS observed_at,
           json_type(item, '$.statistics.viewCount') IS NULL AS views_hidden,
           json_type(item, '$.statistics.likeCount') IS NULL AS likes_hidden,
           json_type(item, '$.statistics.commentCount') IS NULL AS comments_hidden,
           coalesce(json_type(item, '$.id') = 'VARCHAR' AND item ->> '$.id' <> ''
                    AND json_type(item, '$.snippet') = 'OBJECT'
                    AND json_type(item, '$.statistics') = 'OBJECT', false) AS accepted
    FROM vitems
),
details AS (
    SELECT request_id, position, run_id, video_id, title, views, likes, comments, channel_id,
           published_at, observed_at
    FROM items_parsed WHERE accepted
),
chosen_snap AS (
    SELECT * FROM details
    QUALIFY row_number() OVER (PARTITION BY run_id, video_id
                               ORDER BY observed_at DESC, request_id DESC, position) = 1
),
collected AS (
    SELECT s.run_id, s.playlist_id, s.page_no, s.position, s.video_id, c.title, c.views,
           c.comments, c.likes, c.observed_at
    FROM scan s JOIN chosen_snap c ON c.run_id = s.run_id AND c.video_id = s.video_id
)
"""

PLAYLIST_SCAN_SQL = PLAYLIST_CHAIN_CTE + "SELECT * FROM scan"

PAGE_CHAIN_SQL = PLAYLIST_CHAIN_CTE + """
SELECT fetch_id, run_id, playlist_id, page_token, next_token,
       CAST(page_no AS INTEGER) AS page_no
FROM chain
"""

VIDEO_DETAILS_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + "SELECT * FROM details"

COLLECT_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + "SELECT * FROM collected"

RUN_TOTALS_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + """
, per_video AS (
    SELECT run_id, playlist_id, video_id, any_value(views) AS views, any_value(likes) AS likes,
           any_value(comments) AS comments, min(observed_at) AS observed_at
    FROM collected GROUP BY 1, 2, 3
)
SELECT run_id, playlist_id, min(observed_at) AS crawled_at, count(*) AS videos,
       sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes, sum(comments)::BIGINT AS comments
FROM per_video GROUP BY 1, 2
"""

MEMBERSHIP_SQL = PLAYLIST_CHAIN_CTE + """
, crawls AS (
    SELECT playlist_id, run_id,
           lag(run_id) OVER (PARTITION BY playlist_id ORDER BY first_fetched_at, run_id)
               AS previous_run_id
    FROM outcomes WHERE complete
),
members AS (SELECT DISTINCT playlist_id, run_id, video_id FROM scan WHERE complete),
pairs AS (SELECT * FROM crawls WHERE previous_run_id IS NOT NULL)
SELECT p.playlist_id, p.run_id, p.previous_run_id, m.video_id, 'added' AS change
FROM pairs p JOIN members m ON m.playlist_id = p.playlist_id AND m.run_id = p.run_id
WHERE NOT EXISTS (SELECT 1 FROM members b WHERE b.playlist_id = p.playlist_id
                  AND b.run_id = p.previous_run_id AND b.video_id = m.video_id)
UNION ALL
SELECT p.playlist_id, p.run_id, p.previous_run_id, m.video_id, 'removed'
FROM pairs p JOIN members m ON m.playlist_id = p.playlist_id AND m.run_id = p.previous_run_id
WHERE NOT EXISTS (SELECT 1 FROM members b WHERE b.playlist_id = p.playlist_id
                  AND b.run_id = p.run_id AND b.video_id = m.video_id)
"""

CRAWL_HEALTH_SQL = PLAYLIST_CHAIN_CTE + """
, responses AS (
    SELECT run_id, playlist_id, count(*) AS responses,
           count(*) FILTER (WHERE http_status <> 200) AS errors
    FROM pp GROUP BY 1, 2
),
n_items AS (
    SELECT run_id, playlist_id, count(*) AS items FROM all_items
    WHERE video_id IS NOT NULL GROUP BY 1, 2
)
SELECT r.run_id, r.playlist_id, r.responses, r.errors,
       CAST(coalesce(o.pages, 0) AS INTEGER) AS pages, coalesce(o.complete, false) AS complete,
       coalesce(n.items, 0) AS items, o.expected
FROM responses r LEFT JOIN outcomes o USING (run_id, playlist_id)
LEFT JOIN n_items n USING (run_id, playlist_id)
"""

MISSING_DETAILS_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + """
, listed AS (SELECT run_id, video_id, count(*) AS items FROM scan GROUP BY 1, 2),
requests AS (
    SELECT run_id, video_id, count(*) AS requests,
           arg_max(http_status, (fetched_at, request_id)) AS last_status
    FROM video_pages GROUP BY 1, 2
)
SELECT l.run_id, l.video_id, l.items, coalesce(r.requests, 0) AS requests, r.last_status
FROM listed l LEFT JOIN requests r USING (run_id, video_id)
WHERE NOT EXISTS (SELECT 1 FROM details d WHERE d.run_id = l.run_id AND d.video_id = l.video_id)
"""

GONE_VIDEOS_SQL = """
WITH vp AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS vj
    FROM video_pages
),
lookups AS (
    SELECT video_id, fetched_at, request_id, json_array_length(vj, '$.items') = 0 AS empty
    FROM vp WHERE page_token IS NULL AND http_status = 200 AND json_type(vj, '$.items') = 'ARRAY'
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, request_id DESC)
                  AS back
    FROM lookups
),
last_found AS (
    SELECT video_id, arg_max(fetched_at, (fetched_at, request_id)) AS last_found_at,
           max((fetched_at, request_id)) AS k
    FROM lookups WHERE NOT empty GROUP BY 1
)
SELECT f.video_id, f.last_found_at, min(l.fetched_at) AS gone_since,
       count(*) AS empty_lookups
FROM last_found f JOIN lookups l ON l.video_id = f.video_id AND l.empty
     AND (l.fetched_at, l.request_id) > f.k
WHERE f.video_id IN (SELECT video_id FROM ordered WHERE back = 1 AND empty)
GROUP BY 1, 2
"""

HIDDEN_COUNTERS_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + """
SELECT video_id, count(*) AS snapshots,
       count(*) FILTER (WHERE views_hidden) AS views_hidden,
       count(*) FILTER (WHERE likes_hidden) AS likes_hidden,
       count(*) FILTER (WHERE comments_hidden) AS comments_hidden
FROM items_parsed WHERE accepted GROUP BY 1
HAVING count(*) FILTER (WHERE views_hidden OR likes_hidden OR comments_hidden) > 0
"""

CHANNEL_DAILY_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + """
, daily AS (
    SELECT * FROM (SELECT *, CAST(timezone('UTC', observed_at) AS DATE) AS day FROM details)
    QUALIFY row_number() OVER (PARTITION BY video_id, day
                               ORDER BY observed_at DESC, request_id DESC) = 1
)
SELECT channel_id, day, count(*) AS videos, sum(views)::BIGINT AS views FROM daily GROUP BY 1, 2
"""

API_ERRORS_SQL = """
WITH pp AS (SELECT DISTINCT ON (fetch_id) * FROM playlist_pages),
both_sources AS (
    SELECT 'playlist' AS source, fetched_at, http_status, body FROM pp
    UNION ALL
    SELECT 'video', fetched_at, http_status, body FROM video_pages
)
SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, http_status,
       count(*) AS responses,
       count(*) FILTER (WHERE json_valid(body) AND json_type(body) = 'OBJECT'
                        AND json_type(body, '$.error') IS NOT NULL) AS error_bodies
FROM both_sources GROUP BY 1, 2, 3
"""

# Hours from publication (earliest accepted publishedAt) to the first valid message.
DISCOVERY_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + """
, distinct_rows AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
),
texts AS (
    SELECT topic, "partition", "offset", "timestamp" AS arrived_at, value,
           try(decode(value)) AS txt
    FROM distinct_rows
),
objects AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   THEN txt END AS oj
    FROM texts
),
seen AS (
    SELECT oj ->> '$.VIDEO_ID' AS video_id, min(arrived_at) AS first_seen
    FROM objects
    WHERE json_type(oj, '$.VIDEO_ID') = 'VARCHAR' AND oj ->> '$.VIDEO_ID' <> ''
    GROUP BY 1
),
published AS (
    SELECT video_id, min(published_at) AS published_at FROM details
    WHERE published_at IS NOT NULL GROUP BY 1
)
SELECT p.video_id, p.published_at, s.first_seen,
       (epoch_us(s.first_seen) - epoch_us(p.published_at)) / 1e6 / 3600.0 AS latency_hours
FROM published p JOIN seen s USING (video_id)
"""

# Active tracked playlists a run did not crawl to the end.
MISSED_CRAWLS_SQL = PLAYLIST_CHAIN_CTE + """
, runs AS (SELECT run_id, min(fetched_at) AS started_at FROM pp GROUP BY 1),
responses AS (SELECT run_id, playlist_id, count(*) AS responses FROM pp GROUP BY 1, 2),
due AS (
    SELECT r.run_id, p.playlist_id, p.channel_id, r.started_at
    FROM playlists p JOIN runs r ON p.tracked_since <= r.started_at
    WHERE p.active
)
SELECT * FROM (
    SELECT d.run_id, d.playlist_id, d.channel_id, d.started_at,
           CASE WHEN s.responses IS NULL THEN 'not_crawled'
                WHEN o.complete IS NULL THEN 'no_first_page'
                WHEN NOT o.complete THEN 'incomplete' END AS status,
           coalesce(s.responses, 0) AS responses
    FROM due d LEFT JOIN responses s USING (run_id, playlist_id)
    LEFT JOIN outcomes o USING (run_id, playlist_id))
WHERE status IS NOT NULL
"""

# Video lookups of each run, numbered over all its playlists, five seconds apart.
PACED_REQUESTS_SQL = PLAYLIST_CHAIN_CTE + """
SELECT run_id, request_no, playlist_id, page_no, position, video_id,
       started_at + request_no * INTERVAL 5 SECONDS AS due_at
FROM (SELECT *, min(fetched_at) OVER (PARTITION BY run_id) AS started_at,
             row_number() OVER (PARTITION BY run_id
                                ORDER BY playlist_id, page_no, position) - 1 AS request_no
      FROM scan)
"""

# The last complete crawl of each playlist and the last known views of its videos, by day.
PLAYLIST_DAILY_VIEWS_SQL = PLAYLIST_CHAIN_CTE + "," + DAILY_COUNTERS_CTE.replace("WITH", "", 1) + """
, crawls AS (
    SELECT playlist_id, run_id, first_fetched_at,
           CAST(CAST(first_fetched_at AS TIMESTAMP) + INTERVAL 7 HOURS AS DATE) AS crawl_day
    FROM outcomes WHERE complete
),
days AS (
    SELECT playlist_id, CAST(day AS DATE) AS day
    FROM (SELECT DISTINCT playlist_id FROM crawls),
         range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-05-31', INTERVAL 1 DAY) AS t(day)
),
current_crawls AS (
    SELECT d.playlist_id, d.day, c.run_id
    FROM days d JOIN crawls c ON c.playlist_id = d.playlist_id AND c.crawl_day <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.playlist_id, d.day
                               ORDER BY c.first_fetched_at DESC, c.run_id DESC) = 1
),
held AS (
    SELECT DISTINCT c.playlist_id, c.day, s.video_id
    FROM current_crawls c JOIN scan s ON s.playlist_id = c.playlist_id AND s.run_id = c.run_id
),
viewed AS (
    SELECT h.*, v.views
    FROM held h ASOF LEFT JOIN (SELECT video_id, day, views FROM daily WHERE views IS NOT NULL) v
      ON v.video_id = h.video_id AND v.day <= h.day
)
SELECT c.playlist_id, c.day, count(v.video_id) AS videos, count(v.views) AS known,
       CAST(sum(v.views) AS BIGINT) AS views
FROM current_crawls c LEFT JOIN viewed v USING (playlist_id, day)
GROUP BY c.playlist_id, c.day
"""

# What each daily run adds to the keyed table, oldest run first.
BACKFILL_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + """
, runs AS (
    SELECT run_id, min(fetched_at) AS started_at FROM playlist_pages GROUP BY run_id
),
firsts AS (
    SELECT video_id, run_id FROM collected JOIN runs USING (run_id)
    WHERE video_id NOT IN (SELECT video_id FROM stored_videos)
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY started_at, run_id) = 1
),
counted AS (
    SELECT run_id, started_at,
           (SELECT count(*) FROM scan s WHERE s.run_id = r.run_id) AS items,
           (SELECT count(*) FROM collected c WHERE c.run_id = r.run_id) AS snapshots,
           (SELECT count(*) FROM firsts f WHERE f.run_id = r.run_id) AS new_videos
    FROM runs r
)
SELECT *, CAST((SELECT count(*) FROM stored_videos)
               + sum(new_videos) OVER (ORDER BY started_at, run_id) AS BIGINT) AS stored_videos
FROM counted
"""
