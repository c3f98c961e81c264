-- uses: refreshed_plays
WITH observed AS (
    SELECT listener_id, artist_id, stamp AS valid_from,
        first(artist_name ORDER BY played_at DESC NULLS LAST, artist_name NULLS LAST)
            AS artist_name,
        count(*) AS total_plays, count(DISTINCT track_id) AS unique_tracks,
        sum(duration_ms) / 60000 AS total_minutes, avg(energy) AS avg_energy
    FROM refreshed_plays
    WHERE artist_id IS NOT NULL
    GROUP BY listener_id, artist_id, stamp
), opened AS (
    SELECT * FROM observed
    QUALIFY (total_plays, unique_tracks, total_minutes) IS DISTINCT FROM
        lag((total_plays, unique_tracks, total_minutes))
            OVER (PARTITION BY listener_id, artist_id ORDER BY valid_from)
)
SELECT listener_id, artist_id, valid_from,
    lead(valid_from) OVER (PARTITION BY listener_id, artist_id ORDER BY valid_from) AS valid_to,
    artist_name, total_plays, unique_tracks, total_minutes, avg_energy
FROM opened
