-- uses: ranked_tracks
SELECT listener_id, place AS rank, track_id, track_name, artist_name, play_count, mood, energy,
    valence
FROM ranked_tracks
WHERE place <= 20
