-- uses: plays_in_sessions
WITH counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY listener_id, session_id, mood) AS mood_plays,
        min(place) OVER (PARTITION BY listener_id, session_id, artist_name) AS debut
    FROM plays_in_sessions
)
SELECT listener_id, session_id, min(played_at) AS session_start, max(played_at) AS session_end,
    count(*) AS tracks_played, sum(duration_ms) / 60000 AS total_minutes, avg(energy) AS avg_energy,
    avg(valence) AS avg_valence, avg(danceability) AS avg_danceability, avg(tempo) AS avg_tempo,
    first(mood ORDER BY mood_plays DESC, mood) AS dominant_mood,
    coalesce(string_agg(artist_name, ', ' ORDER BY place) FILTER (place = debut), '') AS artists,
    min(play_date) AS session_date, min(play_hour) AS session_start_hour,
    first(play_hour ORDER BY place) AS first_play_hour
FROM counted
GROUP BY listener_id, session_id
