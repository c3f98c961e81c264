-- uses: listening_sessions
SELECT listener_id,
    row_number() OVER (PARTITION BY listener_id ORDER BY session_start DESC)::INT AS rank,
    session_id, session_start, tracks_played, total_minutes, dominant_mood, artists
FROM listening_sessions
QUALIFY rank <= 20
