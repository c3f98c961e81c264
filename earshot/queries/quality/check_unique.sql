-- uses: staged_features, artist_stats, track_stats
SELECT *, count(*) AS row_count
FROM (
    SELECT 'artist_stats' AS model, 'artist_id' AS column_name, listener_id, artist_id AS key_value
    FROM artist_stats
    UNION ALL SELECT 'track_stats', 'track_id', listener_id, track_id FROM track_stats
    UNION ALL SELECT 'staged_features', 'track_id', NULL, track_id FROM staged_features
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
