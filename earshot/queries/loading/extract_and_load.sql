-- uses: flatten_plays, landed_features
WITH landed AS (
    SELECT listener_id, pull_id, extracted_at AS play_load FROM flatten_plays
    UNION ALL BY NAME
    SELECT listener_id, pull_id, extracted_at AS feature_load FROM landed_features
    UNION ALL BY NAME
    SELECT listener_id, pull_id FROM play_pages
)
SELECT listener_id, pull_id, count(play_load) AS plays_count, count(feature_load) AS features_count,
    strftime(min(play_load), 'RAW_PLAYS_%Y%m%d_%H%M%S') AS plays_batch_id,
    strftime(min(feature_load), 'RAW_FEATURES_%Y%m%d_%H%M%S') AS features_batch_id
FROM landed
GROUP BY listener_id, pull_id
