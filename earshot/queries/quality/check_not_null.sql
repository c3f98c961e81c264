-- uses: staged_plays, staged_features
SELECT 'staged_plays' AS model, 'track_id' AS column_name, listener_id, played_at_text, track_id,
    loaded_at
FROM staged_plays WHERE track_id IS NULL
UNION ALL
SELECT 'staged_plays', 'played_at', listener_id, played_at_text, track_id, loaded_at
FROM staged_plays WHERE played_at IS NULL
UNION ALL
SELECT 'staged_features', 'track_id', NULL, NULL, track_id, loaded_at
FROM staged_features WHERE track_id IS NULL
