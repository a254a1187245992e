"""Reference SQL (DuckDB dialect) for the topic reports, used to test the Spark jobs.

Each constant is a complete query over views named after the landed tables. They
share one decoding block, written independently of the Spark decoder: JSON is
typed with DuckDB's own ``json_type``.
"""

# Distinct landed messages decoded into typed snapshot fields.
DECODED_CTE = r"""
WITH distinct_rows AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM topic_messages
),
texts AS (
    SELECT topic, "partition", "offset", "timestamp" AS arrived_at, "key", value,
           try(decode(value)) AS txt
    FROM distinct_rows
),
objects AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   THEN txt END AS j
    FROM texts
),
decoded AS (
    SELECT topic, "partition", "offset", arrived_at, "key", value, txt, j,
        CASE WHEN json_type(j, '$.VIDEO_ID') = 'VARCHAR' THEN j ->> '$.VIDEO_ID' END AS video_id,
        CASE WHEN json_type(j, '$.TITLE') = 'VARCHAR' THEN j ->> '$.TITLE' END AS title,
        CASE WHEN json_type(j, '$.VIEWS') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(j ->> '$.VIEWS' AS BIGINT) END AS views,
        CASE WHEN json_type(j, '$.COMMENTS') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(j ->> '$.COMMENTS' AS BIGINT) END AS comments,
        CASE WHEN json_type(j, '$.LIKES') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(j ->> '$.LIKES' AS BIGINT) END AS likes,
        CASE WHEN json_type(j, '$.DATE') = 'VARCHAR'
              AND regexp_full_match(j ->> '$.DATE',
                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(j ->> '$.DATE' AS TIMESTAMP) END AS observed_at
    FROM objects
),
replay AS (
    SELECT *, coalesce(video_id <> '', false) AS valid FROM decoded
),
valid_msgs AS (
    SELECT * FROM replay WHERE valid
)
"""

TOPIC_REPLAY_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset", arrived_at, video_id, title, views, comments, likes,
       observed_at, valid
FROM replay
"""

FIRST_SNAPSHOT_SQL = DECODED_CTE + """
SELECT video_id, title, views, comments, likes, CAST(observed_at AS DATE) AS updated_at
FROM valid_msgs
QUALIFY row_number() OVER (PARTITION BY video_id
                           ORDER BY arrived_at, "partition", "offset") = 1
"""

LATEST_SNAPSHOT_SQL = DECODED_CTE + """
SELECT video_id, title, views, comments, likes, observed_at, arrived_at
FROM valid_msgs
QUALIFY row_number() OVER (PARTITION BY video_id
                           ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
"""

DAILY_COUNTERS_CTE = DECODED_CTE + """
, daily AS (
    SELECT video_id, day, title, views, comments, likes, snapshots FROM (
        SELECT video_id, CAST(observed_at AS DATE) AS day, title, views, comments, likes,
               count(*) OVER (PARTITION BY video_id, CAST(observed_at AS DATE)) AS snapshots,
               row_number() OVER (PARTITION BY video_id, CAST(observed_at AS DATE)
                                  ORDER BY observed_at DESC, arrived_at DESC,
                                           "partition" DESC, "offset" DESC) AS rn
        FROM valid_msgs WHERE observed_at IS NOT NULL)
    WHERE rn = 1
)
"""

DAILY_COUNTERS_SQL = DAILY_COUNTERS_CTE + "SELECT * FROM daily"

DAILY_VIEW_GAIN_SQL = DAILY_COUNTERS_CTE + """
SELECT video_id, day, views,
       lag(day) OVER w AS previous_day,
       views - lag(views) OVER w AS gain,
       CAST(day - lag(day) OVER w AS INTEGER) AS days_between
FROM daily WHERE views IS NOT NULL
WINDOW w AS (PARTITION BY video_id ORDER BY day)
"""

TOP_VIDEOS_SQL = DECODED_CTE + """
, scores AS (
    SELECT CAST(observed_at AS DATE) AS day, video_id, max(views) AS views
    FROM valid_msgs WHERE observed_at IS NOT NULL AND views IS NOT NULL
    GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, video_id, views FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, video_id) AS rank
    FROM scores)
WHERE rank <= 10
"""

ENGAGEMENT_SQL = DECODED_CTE + """
, latest AS (
    SELECT * FROM valid_msgs
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT video_id, views, likes, comments,
       CASE WHEN views <> 0 AND likes IS NOT NULL THEN likes::DOUBLE / views END AS like_rate,
       CASE WHEN views <> 0 AND comments IS NOT NULL
            THEN comments::DOUBLE / views END AS comment_rate
FROM latest
"""

NEW_VIDEOS_SQL = DECODED_CTE + """
, firsts AS (
    SELECT video_id, CAST(observed_at AS DATE) AS updated_at FROM valid_msgs
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY arrived_at, "partition", "offset") = 1
)
SELECT updated_at, count(*) AS videos FROM firsts GROUP BY 1
"""

OVERFLOW_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset", video_id, views, comments, likes,
       coalesce(views > 2147483647, false) AS over_views,
       coalesce(comments > 2147483647, false) AS over_comments,
       coalesce(likes > 2147483647, false) AS over_likes
FROM valid_msgs
WHERE views > 2147483647 OR comments > 2147483647 OR likes > 2147483647
"""

SUMMARY_SQL = DECODED_CTE + """
SELECT 'views' AS "column", count(views) AS n, avg(views) AS mean, stddev_samp(views) AS stddev,
       min(views) AS min, max(views) AS max FROM valid_msgs
UNION ALL
SELECT 'comments', count(comments), avg(comments), stddev_samp(comments), min(comments),
       max(comments) FROM valid_msgs
UNION ALL
SELECT 'likes', count(likes), avg(likes), stddev_samp(likes), min(likes), max(likes)
FROM valid_msgs
"""

LATE_SQL = DECODED_CTE + """
SELECT * FROM (
    SELECT topic, "partition", "offset", video_id, observed_at,
           timezone('UTC', arrived_at) + INTERVAL 7 HOUR AS arrived_local,
           epoch_us(timezone('UTC', arrived_at) + INTERVAL 7 HOUR - observed_at) / 1e6
               AS lag_seconds
    FROM valid_msgs WHERE observed_at IS NOT NULL)
WHERE lag_seconds > 3600
"""

TITLE_CHANGES_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset", video_id, observed_at, old_title, new_title FROM (
    SELECT *, title AS new_title,
           lag(title) OVER (PARTITION BY video_id
                            ORDER BY observed_at, arrived_at, "partition", "offset")
               AS old_title
    FROM valid_msgs WHERE title IS NOT NULL AND observed_at IS NOT NULL)
WHERE old_title IS NOT NULL AND old_title <> new_title
"""

COUNTER_REGRESSIONS_SQL = DECODED_CTE + """
, stacked AS (
    SELECT topic, "partition", "offset", arrived_at, video_id, observed_at,
           'views' AS counter, views AS value FROM valid_msgs
    UNION ALL
    SELECT topic, "partition", "offset", arrived_at, video_id, observed_at,
           'likes', likes FROM valid_msgs
    UNION ALL
    SELECT topic, "partition", "offset", arrived_at, video_id, observed_at,
           'comments', comments FROM valid_msgs
)
SELECT topic, "partition", "offset", counter, video_id, observed_at, previous, value FROM (
    SELECT *, lag(value) OVER (PARTITION BY video_id, counter
                               ORDER BY observed_at, arrived_at, "partition", "offset")
                  AS previous
    FROM stacked WHERE value IS NOT NULL AND observed_at IS NOT NULL)
WHERE value < previous
"""

REJECTS_CTE = DECODED_CTE + """
, rejects AS (
    SELECT topic, "partition", "offset", arrived_at,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN txt IS NULL THEN 'not_utf8'
                WHEN j IS NULL THEN 'not_json'
                ELSE 'no_video_id' END AS reason,
           value
    FROM replay WHERE NOT valid
)
"""

REJECTS_SQL = REJECTS_CTE + "SELECT * FROM rejects"

REJECT_COUNTS_SQL = REJECTS_CTE + """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, reason, count(*) AS messages
FROM rejects GROUP BY 1, 2
"""

DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
ranked AS (
    SELECT topic, "partition", value,
           row_number() OVER (PARTITION BY value
                              ORDER BY "timestamp", "partition", "offset") AS rn
    FROM d WHERE value IS NOT NULL
),
landed AS (SELECT topic, "partition", count(*) AS landed FROM topic_messages GROUP BY 1, 2),
msgs AS (SELECT topic, "partition", count(*) AS messages FROM d GROUP BY 1, 2),
resent AS (SELECT topic, "partition", count(*) FILTER (WHERE rn > 1) AS resent
           FROM ranked GROUP BY 1, 2)
SELECT l.topic, l."partition", landed, messages, landed - messages AS copies,
       coalesce(resent, 0) AS resent
FROM landed l JOIN msgs USING (topic, "partition") LEFT JOIN resent USING (topic, "partition")
"""

PARTITION_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM d GROUP BY 1, 2
"""

COMPACT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages
           WHERE "key" IS NOT NULL),
last AS (
    SELECT * FROM d
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "key"
                               ORDER BY "offset" DESC) = 1
)
SELECT topic, "partition", "key", "offset", value, "timestamp" FROM last
WHERE value IS NOT NULL
"""

SCHEMA_DRIFT_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
t AS (SELECT *, try(decode(value)) AS txt FROM d),
s AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                   THEN array_to_string(json_keys(txt), ',') END AS signature
    FROM t
)
SELECT signature, "key" IS NOT NULL AS keyed, count(*) AS messages, min("timestamp") AS first_at
FROM s GROUP BY 1, 2
"""

DISTINCT_VIDEOS_SQL = DECODED_CTE + """
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
       count(DISTINCT video_id) AS videos
FROM valid_msgs GROUP BY 1
"""

MILESTONES_SQL = DECODED_CTE + """
, levels AS (SELECT unnest([1000000, 10000000, 100000000, 1000000000]) AS milestone),
reached AS (
    SELECT v.*, l.milestone FROM valid_msgs v JOIN levels l ON v.views >= l.milestone
)
SELECT video_id, milestone::BIGINT AS milestone, topic, "partition", "offset", arrived_at, views
FROM reached
QUALIFY row_number() OVER (PARTITION BY video_id, milestone
                           ORDER BY arrived_at, "partition", "offset") = 1
"""

SESSION_BURSTS_SQL = DECODED_CTE + """
, gaps AS (
    SELECT video_id, arrived_at, views,
           CASE WHEN lag(arrived_at) OVER w IS NULL
                  OR arrived_at - lag(arrived_at) OVER w >= INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM valid_msgs
    WINDOW w AS (PARTITION BY video_id ORDER BY arrived_at, "partition", "offset")
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY video_id ORDER BY arrived_at
                                ROWS UNBOUNDED PRECEDING) AS burst
    FROM gaps
)
SELECT video_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at,
       count(*) AS messages, max(views) AS max_views
FROM numbered GROUP BY video_id, burst
"""

MESSAGES_PER_HOUR_SQL = DECODED_CTE + """
SELECT date_trunc('hour', timezone('UTC', arrived_at)) AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE valid) AS valid
FROM replay GROUP BY 1
"""

STREAM_DEDUP_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
w AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           lag("timestamp") OVER (PARTITION BY value
                                  ORDER BY "timestamp", "partition", "offset") AS prev_ts
    FROM d
)
SELECT topic, "partition", "offset", "timestamp", value FROM w
WHERE value IS NULL OR prev_ts IS NULL OR "timestamp" - prev_ts > INTERVAL 60 SECOND
"""

DELIMITED_SQL = r"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
t AS (SELECT topic, "partition", "offset",
             string_split(decode(value), ', "') AS parts
      FROM d),
r AS (
    SELECT topic, "partition", "offset",
           string_split(parts[1], ': ')[2] AS r0, string_split(parts[2], ': ')[2] AS r1,
           string_split(parts[3], ': ')[2] AS r2, string_split(parts[4], ': ')[2] AS r3,
           string_split(parts[5], ': ')[2] AS r4, string_split(parts[6], ': ')[2] AS r5
    FROM t
)
SELECT topic, "partition", "offset", r0 AS video_id, r1 AS title,
       CASE WHEN regexp_full_match(trim(r2, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(r2, ' ') AS BIGINT) END AS views,
       CASE WHEN regexp_full_match(trim(r3, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(r3, ' ') AS BIGINT) END AS comments,
       CASE WHEN regexp_full_match(trim(r4, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(r4, ' ') AS BIGINT) END AS likes,
       CASE WHEN regexp_full_match(substr(split_part(r5, '}', 1), 2, 19),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(substr(split_part(r5, '}', 1), 2, 19) AS TIMESTAMP) END AS dates
FROM r
"""

# The keyed table after ingesting the topic: stored rows win, then each new
# video's first valid message in arrival order.
STORE_INGEST_SQL = DECODED_CTE + """
, firsts AS (
    SELECT video_id, title, views, comments, likes, CAST(observed_at AS DATE) AS updated_at
    FROM valid_msgs
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY arrived_at, "partition", "offset") = 1
)
SELECT * FROM stored_videos
UNION ALL
SELECT * FROM firsts WHERE video_id NOT IN (SELECT video_id FROM stored_videos)
"""

# Valid decoded rows, as a streaming callback receives them.
VALID_ROWS_SQL = DECODED_CTE + """
SELECT topic, "partition", "offset", video_id, title, views, comments, likes, observed_at
FROM valid_msgs
"""

# The keyed table upserted with each video's last valid message.
MERGE_LATEST_SQL = DECODED_CTE + """
, latest AS (
    SELECT video_id, title, views, comments, likes, CAST(observed_at AS DATE) AS updated_at
    FROM valid_msgs
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT * FROM stored_videos WHERE video_id NOT IN (SELECT video_id FROM latest)
UNION ALL
SELECT * FROM latest
"""

# Store against topic, per video.
RECONCILE_SQL = DECODED_CTE + """
, per_video AS (
    SELECT video_id, count(*) AS messages FROM valid_msgs GROUP BY 1
),
firsts AS (
    SELECT video_id, title, views, comments, likes, CAST(observed_at AS DATE) AS d
    FROM valid_msgs
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY arrived_at, "partition", "offset") = 1
)
SELECT coalesce(s.video_id, p.video_id) AS video_id,
       CASE WHEN s.video_id IS NOT NULL AND p.video_id IS NOT NULL THEN 'both'
            WHEN s.video_id IS NOT NULL THEN 'store_only' ELSE 'topic_only' END AS status,
       coalesce(p.messages, 0) AS messages,
       CASE WHEN s.video_id IS NOT NULL AND p.video_id IS NOT NULL THEN
            s.title IS NOT DISTINCT FROM f.title AND s.views IS NOT DISTINCT FROM f.views
            AND s.comments IS NOT DISTINCT FROM f.comments
            AND s.likes IS NOT DISTINCT FROM f.likes
            AND s.updated_at IS NOT DISTINCT FROM f.d END AS matches_first
FROM stored_videos s FULL OUTER JOIN per_video p ON s.video_id = p.video_id
LEFT JOIN firsts f ON f.video_id = coalesce(s.video_id, p.video_id)
"""

# How far each topic partition has been read, and the new videos whose first valid message
# it holds.
INGEST_PROGRESS_SQL = DECODED_CTE + """
, added AS (
    SELECT topic, "partition", count(*) AS added
    FROM (SELECT * FROM valid_msgs
          QUALIFY row_number() OVER (PARTITION BY video_id
                                     ORDER BY arrived_at, "partition", "offset") = 1)
    WHERE video_id NOT IN (SELECT video_id FROM stored_videos)
    GROUP BY ALL
)
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(*) AS messages,
       count(*) FILTER (WHERE NOT valid) AS rejected, coalesce(any_value(added), 0) AS added
FROM replay LEFT JOIN added USING (topic, "partition")
GROUP BY topic, "partition"
"""
