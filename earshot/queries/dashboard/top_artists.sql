-- uses: leading_artists
SELECT listener_id, rank, artist_id, artist_name, total_plays, unique_tracks, total_minutes,
    avg_energy
FROM leading_artists
