-- uses: track_stats
SELECT *,
    row_number() OVER (
        PARTITION BY listener_id
        ORDER BY play_count DESC, track_id, first_played_at NULLS FIRST, track_name NULLS FIRST,
            artist_name NULLS FIRST, album_name NULLS FIRST, duration_ms NULLS FIRST,
            is_explicit NULLS FIRST
    )::INT AS place
FROM track_stats
