-- uses: leading_artists
SELECT listener_id, artist_name,
    unnest(['Danceability', 'Energy', 'Valence', 'Tempo (norm)']) AS category, artist_id,
    unnest([avg_danceability, avg_energy, avg_valence, if(avg_tempo > 200, 1, avg_tempo / 200)])
        AS value
FROM (
    SELECT * FROM leading_artists
    WHERE artist_name IS NOT NULL
    QUALIFY rank = min(rank) OVER (PARTITION BY listener_id, artist_name)
)
