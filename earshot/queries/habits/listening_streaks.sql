-- uses: plays_in_sessions
WITH silences AS (
    SELECT *, play_date - prev_played_at::DATE - 1 AS silence FROM plays_in_sessions
), numbered AS (
    SELECT *, count(*) FILTER (silence > 0) OVER (PARTITION BY listener_id ORDER BY place) AS streak
    FROM silences
)
SELECT listener_id, min(play_date) AS streak_start, max(play_date) AS streak_end,
    count(DISTINCT play_date) AS days, count(*) AS plays, sum(duration_ms) / 60000 AS total_minutes,
    max(silence) FILTER (silence > 0) AS silent_days_before
FROM numbered
GROUP BY listener_id, streak
