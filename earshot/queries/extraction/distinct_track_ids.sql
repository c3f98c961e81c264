-- uses: staged_plays
SELECT DISTINCT track_id FROM staged_plays WHERE track_id <> ''
