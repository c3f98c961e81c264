-- uses: staged_features, flatten_plays
SELECT * FROM staged_features
WHERE track_id IN (SELECT track_id FROM flatten_plays WHERE track_id <> '')
