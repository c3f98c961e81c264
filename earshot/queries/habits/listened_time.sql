-- uses: plays_in_sessions
WITH gaps AS (
    SELECT *, duration_ms * 1000 AS length,
        epoch_us(lead(played_at) OVER (PARTITION BY listener_id ORDER BY place))
            - epoch_us(played_at) AS gap
    FROM plays_in_sessions
)
SELECT listener_id, play_date, count(*) AS plays, count(*) FILTER (gap < length) AS cut_short_plays,
    sum(length) / 60e6 AS full_minutes, sum(if(gap < length, gap, length)) / 60e6 AS heard_minutes
FROM gaps
GROUP BY ALL
