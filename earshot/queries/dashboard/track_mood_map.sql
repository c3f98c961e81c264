-- uses: ranked_tracks
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY place)::INT AS rank,
    track_id, track_name, artist_name, energy, valence, danceability, play_count, mood
FROM ranked_tracks
WHERE energy IS NOT NULL
QUALIFY rank <= 500
