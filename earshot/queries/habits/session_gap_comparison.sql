-- uses: plays_in_sessions
WITH gaps AS (
    SELECT listener_id, place, unnest(['boundary', 'elapsed']) AS gap_mode,
        unnest([
            date_trunc('minute', played_at) - date_trunc('minute', prev_played_at),
            played_at - prev_played_at
        ]) AS gap
    FROM plays_in_sessions
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > to_minutes(gap_minutes))
            OVER (PARTITION BY listener_id, gap_mode, gap_minutes ORDER BY place) AS session_no
    FROM (SELECT *, unnest([15, 30, 60]) AS gap_minutes FROM gaps)
), sizes AS (
    SELECT listener_id, gap_mode, gap_minutes, session_no, count(*) AS plays
    FROM numbered
    GROUP BY ALL
)
SELECT listener_id, gap_mode, gap_minutes, count(*) AS sessions,
    count(*) FILTER (plays = 1) AS single_play_sessions, max(plays) AS largest_session_plays
FROM sizes
GROUP BY ALL
