-- uses: flatten_plays, refreshed_plays, daily_refresh_restart
WITH plays AS (
    SELECT *, lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at) AS previous_at
    FROM refreshed_plays
    WHERE with_landed
), rebuilt AS (
    SELECT listener_id, count(*) AS staged_rows,
        count(DISTINCT (artist_id, artist_name)) FILTER (artist_id IS NOT NULL) AS artist_rows,
        count(DISTINCT (track_id, track_name, artist_name, album_name, duration_ms, is_explicit))
            FILTER (track_id IS NOT NULL) AS track_rows,
        count(DISTINCT [played_at::DATE]) AS daily_rows,
        count(played_at) - count(*) FILTER (date_diff('minute', previous_at, played_at) <= 30)
            AS session_rows
    FROM plays
    GROUP BY listener_id
), landed AS (
    SELECT listener_id, count(*) AS landed_plays FROM flatten_plays GROUP BY listener_id
), history AS (
    SELECT listener_id, count(*) AS versions, count(valid_to) AS closed
    FROM daily_refresh_restart
    GROUP BY listener_id
)
SELECT listener_id, coalesce(landed_plays, 0) AS landed_plays, staged_rows, artist_rows, track_rows,
    daily_rows, session_rows, coalesce(versions, 0) AS history_rows,
    coalesce(versions - closed, 0) AS open_history_rows
FROM rebuilt
LEFT JOIN landed USING (listener_id)
LEFT JOIN history USING (listener_id)
