-- uses: staged_plays, session_plays
SELECT listener_id, count(*) AS total_plays, count(DISTINCT artist_id) AS unique_artists,
    sum(duration_ms) / 3600000 AS total_hours,
    (SELECT count(DISTINCT session_id) FROM session_plays WHERE listener_id = play.listener_id)
        AS sessions
FROM staged_plays AS play
GROUP BY listener_id
