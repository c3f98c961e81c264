-- uses: recent_days, timeline_kpis, top_artists, top_tracks, track_mood_map
-- uses: artist_audio_profile, recent_sessions
SELECT who AS listener_id,
    (SELECT count(*) FROM recent_days WHERE listener_id = who) AS timeline_rows,
    (SELECT count(*) FROM top_artists WHERE listener_id = who) AS artist_rows,
    (SELECT count(*) FROM top_tracks WHERE listener_id = who) AS track_rows,
    (SELECT count(*) FROM track_mood_map WHERE listener_id = who) AS mood_map_rows,
    (SELECT count(*) FROM artist_audio_profile WHERE listener_id = who) AS profile_rows,
    (SELECT count(*) FROM recent_sessions WHERE listener_id = who) AS session_rows,
    (SELECT avg_daily_minutes FROM timeline_kpis WHERE listener_id = who) AS avg_daily_minutes,
    (SELECT artist_name FROM top_artists WHERE listener_id = who AND rank = 1) AS top_artist_name,
    (SELECT track_name FROM top_tracks WHERE listener_id = who AND rank = 1) AS top_track_name,
    (SELECT session_start FROM recent_sessions WHERE listener_id = who AND rank = 1)
        AS last_session_start
FROM (SELECT DISTINCT listener_id AS who FROM raw_plays)
