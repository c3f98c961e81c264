-- uses: staged_plays, staged_features
WITH results (model, column_name, check_name, failures, rows_checked) AS (
    SELECT 'staged_plays', 'track_id', 'not_null', count(*) - count(track_id), count(*)
    FROM staged_plays
    UNION ALL
    SELECT 'staged_plays', 'played_at', 'not_null', count(*) - count(played_at), count(*)
    FROM staged_plays
    UNION ALL
    SELECT 'staged_features', 'track_id', 'not_null', count(*) - count(track_id), count(*)
    FROM staged_features
    UNION ALL
    SELECT 'staged_features', 'track_id', 'unique', count(DISTINCT track_id) FILTER (repeated),
        count(*)
    FROM (SELECT *, count(*) OVER (PARTITION BY track_id) > 1 AS repeated FROM staged_features)
    UNION ALL
    SELECT 'staged_features', unnest(['danceability', 'energy', 'valence']), 'accepted_range',
        unnest([
            count(*) FILTER (danceability < 0 OR danceability > 1),
            count(*) FILTER (energy < 0 OR energy > 1),
            count(*) FILTER (valence < 0 OR valence > 1)
        ]),
        count(*)
    FROM staged_features
)
SELECT *, failures = 0 AS passed FROM results
