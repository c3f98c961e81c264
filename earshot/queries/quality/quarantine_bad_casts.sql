-- uses: play_deliveries, feature_deliveries
WITH deliveries AS (
    SELECT 'raw_plays' AS raw_table, payload, loaded_at,
        to_json(struct_pack(played_at, duration_ms, explicit := is_explicit, popularity)) AS typed
    FROM play_deliveries
    UNION ALL
    SELECT 'raw_features', payload, loaded_at,
        to_json(struct_pack(danceability, energy, key := musical_key, loudness, mode, speechiness,
            acousticness, instrumentalness, liveness, valence, tempo, time_signature))
    FROM feature_deliveries
), offences AS (
    SELECT raw_table, field, payload ->> field AS bad_value, loaded_at
    FROM (SELECT *, unnest(json_keys(typed)) AS field FROM deliveries)
    WHERE bad_value IS NOT NULL AND (typed ->> field) IS NULL
    UNION ALL
    SELECT raw_table, 'raw_data', NULL, loaded_at FROM deliveries WHERE payload IS NULL
)
SELECT raw_table, field, bad_value, count(*) AS row_count, min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM offences
GROUP BY ALL
