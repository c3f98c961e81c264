-- uses: daily_listening, listening_sessions
SELECT d.listener_id, d.play_date, d.tracks_played, d.total_minutes,
    count(s.session_id) AS sessions_started, max(s.tracks_played) AS longest_session_plays
FROM daily_listening AS d
LEFT JOIN listening_sessions AS s ON s.listener_id = d.listener_id AND s.session_date = d.play_date
WHERE d.play_date IS NOT NULL
GROUP BY ALL
