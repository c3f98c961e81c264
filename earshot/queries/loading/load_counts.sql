-- uses: current_play_deliveries, current_feature_deliveries
SELECT raw_table, batch_id, count(*) FILTER (NOT is_current) AS row_count,
    count(*) FILTER (is_current) AS current_rows,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'raw_plays' AS raw_table, batch_id, loaded_at, false AS is_current FROM play_deliveries
    UNION ALL SELECT 'raw_plays', batch_id, loaded_at, true FROM current_play_deliveries
    UNION ALL SELECT 'raw_features', batch_id, loaded_at, false FROM feature_deliveries
    UNION ALL SELECT 'raw_features', batch_id, loaded_at, true FROM current_feature_deliveries
)
GROUP BY raw_table, batch_id
