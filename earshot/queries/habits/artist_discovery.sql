-- uses: staged_plays
WITH heard AS (
    SELECT listener_id, artist_id, date_trunc('month', played_at)::DATE AS month_start,
        count(*) AS plays
    FROM staged_plays
    WHERE played_at IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY ALL
), this_month AS (
    SELECT *, month_start = min(month_start) OVER (PARTITION BY listener_id, artist_id) AS is_new
    FROM heard
), last_month AS (
    SELECT listener_id, artist_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
        true AS was_heard
    FROM heard
)
SELECT listener_id, month_start, count(plays) AS artists, count(*) FILTER (is_new) AS new_artists,
    count(plays) FILTER (was_heard) AS kept_artists,
    count(*) FILTER (NOT is_new AND was_heard IS NULL) AS returning_artists,
    count(*) FILTER (plays IS NULL) AS dropped_artists,
    sum(if(is_new, plays, 0)) / sum(plays) AS new_play_share
FROM this_month
FULL JOIN last_month USING (listener_id, artist_id, month_start)
GROUP BY ALL
HAVING artists > 0
