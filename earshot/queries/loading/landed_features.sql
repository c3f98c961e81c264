-- uses: flatten_plays, flatten_features
SELECT * FROM flatten_features
SEMI JOIN flatten_plays USING (listener_id, pull_id, track_id)
WHERE track_id <> ''
