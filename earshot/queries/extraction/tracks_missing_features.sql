-- uses: staged_plays, staged_features
SELECT track_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
    max(played_at) AS last_played_at
FROM staged_plays
ANTI JOIN staged_features USING (track_id)
WHERE track_id <> ''
GROUP BY track_id
