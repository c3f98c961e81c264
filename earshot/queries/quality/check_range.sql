-- uses: staged_features
SELECT track_id, column_name, bad_value, loaded_at
FROM staged_features UNPIVOT (bad_value FOR column_name IN (danceability, energy, valence))
WHERE bad_value < 0 OR bad_value > 1
