"""Reference SQL (DuckDB dialect) for the audience reports, used to test the Spark jobs."""

from vidpulse.plans.crawl_sql import MEMBERSHIP_SQL, PLAYLIST_CHAIN_CTE
from vidpulse.plans.topic_sql import DAILY_COUNTERS_CTE

PLAYLISTS_AND_DAYS_CTE = PLAYLIST_CHAIN_CTE + "," + DAILY_COUNTERS_CTE.replace("WITH", "", 1)

ADD_EFFECT_SQL = PLAYLISTS_AND_DAYS_CTE + f"""
, changes AS ({MEMBERSHIP_SQL}),
known AS (SELECT video_id, day, views FROM daily WHERE views IS NOT NULL),
additions AS (
    SELECT c.playlist_id, c.run_id, c.video_id,
           CAST(CAST(o.first_fetched_at AS TIMESTAMP) + INTERVAL 7 HOURS AS DATE) AS added_on
    FROM changes c JOIN outcomes o USING (playlist_id, run_id) WHERE c.change = 'added'
),
asked AS (SELECT *, unnest([-7, 0, 7]) AS shift FROM additions),
seen AS (
    SELECT a.*, (SELECT arg_max(k.views, k.day) FROM known k
                 WHERE k.video_id = a.video_id AND k.day <= a.added_on + a.shift) AS views,
           (SELECT max(k.day) FROM known k WHERE k.video_id = a.video_id) >= a.added_on + a.shift AS covered
    FROM asked a
),
wide AS (
    SELECT playlist_id, run_id, video_id, added_on,
           max(views) FILTER (covered AND shift = -7) AS before,
           max(views) FILTER (covered AND shift = 0) AS at_start,
           max(views) FILTER (covered AND shift = 7) AS after
    FROM seen GROUP BY ALL
)
SELECT playlist_id, run_id, video_id, added_on, at_start - before AS gain_before,
       after - at_start AS gain_after
FROM wide
"""

REGION_CHARTS_SQL = PLAYLISTS_AND_DAYS_CTE + """
, steps AS (
    SELECT video_id, day, views - lag(views) OVER (PARTITION BY video_id ORDER BY day) AS gain
    FROM daily WHERE views IS NOT NULL
),
weeks AS (
    SELECT video_id, CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(sum(gain) AS BIGINT) AS gain
    FROM steps GROUP BY ALL HAVING sum(gain) IS NOT NULL
),
regions AS (
    SELECT DISTINCT p.region, s.video_id FROM playlists p JOIN scan s USING (playlist_id)
),
titles AS (
    SELECT video_id, CAST(date_trunc('week', day) AS DATE) AS week_start, title FROM daily
    QUALIFY row_number() OVER (PARTITION BY video_id, date_trunc('week', day) ORDER BY day DESC) = 1
),
ranked AS (
    SELECT r.region, w.*, row_number() OVER (PARTITION BY r.region, w.week_start
                                             ORDER BY w.gain DESC, w.video_id) AS place
    FROM regions r JOIN weeks w USING (video_id)
)
SELECT region, week_start, CAST(place AS INTEGER) AS rank, video_id, title, gain
FROM ranked JOIN titles USING (video_id, week_start) WHERE place <= 10
"""

# All pairs of videos within each playlist.
RELATED_SQL = PLAYLISTS_AND_DAYS_CTE + """
, listed AS (SELECT DISTINCT playlist_id, video_id FROM scan),
held AS (SELECT video_id, count(*) AS n FROM listed GROUP BY 1),
latest AS (
    SELECT video_id, views FROM valid_msgs
    QUALIFY row_number() OVER (PARTITION BY video_id
                               ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
),
pairs AS (
    SELECT a.video_id, b.video_id AS related_id, count(*) AS shared
    FROM listed a JOIN listed b ON a.playlist_id = b.playlist_id AND a.video_id <> b.video_id GROUP BY 1, 2
),
scored AS (
    SELECT p.*, p.shared / (x.n + y.n - p.shared) AS score, l.views
    FROM pairs p JOIN held x ON x.video_id = p.video_id JOIN held y ON y.video_id = p.related_id
    LEFT JOIN latest l ON l.video_id = p.related_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY video_id
                                 ORDER BY score DESC, views DESC NULLS LAST, related_id) AS place
    FROM scored
)
SELECT video_id, CAST(place AS INTEGER) AS rank, related_id, shared, score FROM ranked WHERE place <= 10
"""
