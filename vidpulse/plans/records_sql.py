"""Reference SQL (DuckDB dialect) for the jobs over all places that hold a video's counters.

``warehouse_records`` is a view of the warehouse's records, read apart from Spark.
"""

from vidpulse.plans.crawl_sql import GONE_VIDEOS_SQL, PLAYLIST_CHAIN_CTE, VIDEO_DETAILS_CTE
from vidpulse.plans.topic_sql import DECODED_CTE

HISTORY_SQL = PLAYLIST_CHAIN_CTE + VIDEO_DETAILS_CTE + "," + DECODED_CTE.replace("WITH", "", 1) + """
, readings AS (
    SELECT 'response' AS source, video_id, CAST(observed_at AS TIMESTAMP) + INTERVAL 7 HOURS AS observed_at,
           NULL::DATE AS stored_day, title, views, comments, likes FROM details
    UNION ALL SELECT 'message', video_id, observed_at, NULL, title, views, comments, likes FROM valid_msgs
    UNION ALL SELECT 'stored', video_id, NULL, updated_at, title, views, comments, likes FROM stored_videos
    UNION ALL SELECT 'export', video_id, NULL, updated_at, title, views, comments, likes FROM warehouse_records
)
SELECT video_id, coalesce(CAST(observed_at AS DATE), stored_day) AS day, observed_at, title, views, comments,
       likes, count(*) FILTER (source = 'response') AS responses, count(*) FILTER (source = 'message') AS messages,
       count(*) FILTER (source = 'stored') AS stored, count(*) FILTER (source = 'export') AS exported
FROM readings WHERE video_id <> '' GROUP BY ALL
"""

RECONCILE_SQL = """
WITH ids AS (
    SELECT video_id FROM stored_videos UNION SELECT video_id FROM warehouse_records
)
SELECT video_id, video_id IN (SELECT video_id FROM stored_videos WHERE video_id IS NOT NULL) AS stored,
       (SELECT count(*) FROM warehouse_records w WHERE w.video_id = i.video_id) AS records,
       (SELECT count(*) FROM warehouse_records w WHERE w.video_id = i.video_id AND EXISTS (
            SELECT 1 FROM stored_videos s WHERE s.video_id = w.video_id
            AND s.title IS NOT DISTINCT FROM w.title AND s.views IS NOT DISTINCT FROM w.views
            AND s.comments IS NOT DISTINCT FROM w.comments AND s.likes IS NOT DISTINCT FROM w.likes
            AND s.updated_at IS NOT DISTINCT FROM w.updated_at)) AS matching
FROM ids i WHERE video_id IS NOT NULL
"""

PURGE_SQL = DECODED_CTE + f"""
, gone AS ({GONE_VIDEOS_SQL}),
links AS (
    SELECT topic, "partition", "offset", video_id FROM replay
    UNION SELECT topic, "partition", "offset", try(decode("key")) FROM replay
)
SELECT video_id, gone_since,
       (SELECT count(*) FROM stored_videos s WHERE s.video_id = g.video_id) AS stored_rows,
       (SELECT count(*) FROM warehouse_records w WHERE w.video_id = g.video_id) AS warehouse_records,
       (SELECT count(*) FROM links l WHERE l.video_id = g.video_id) AS messages
FROM gone g
"""
