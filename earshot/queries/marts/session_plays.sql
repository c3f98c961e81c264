-- uses: plays_in_sessions
SELECT listener_id, played_at_text, track_id, played_at, prev_played_at, is_new_session, session_id
FROM plays_in_sessions
