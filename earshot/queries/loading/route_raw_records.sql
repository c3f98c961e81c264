-- uses: flatten_plays, flatten_features, flatten_playlists, flatten_playlist_tracks
WITH records AS (
    SELECT 'RAW_PLAYS' AS raw_table, to_json(r) AS record FROM flatten_plays AS r
    UNION ALL SELECT 'RAW_FEATURES', to_json(r) FROM flatten_features AS r
    UNION ALL SELECT 'RAW_PLAYLISTS', to_json(r) FROM flatten_playlists AS r
    UNION ALL SELECT 'RAW_PLAYLIST_ITEMS', to_json(r) FROM flatten_playlist_tracks AS r
    UNION ALL SELECT 'RAW_ARTISTS', to_json(r) FROM artist_genres AS r
), loads AS (
    SELECT *, unnest([TIMESTAMP '2024-05-02 07:00', TIMESTAMP '2024-05-02 07:05']) AS loaded_at
    FROM records
)
SELECT raw_table, raw_table || strftime(loaded_at, '_%Y%m%d_%H%M%S') AS batch_id, loaded_at,
    count(*) AS row_count,
    sum(len([kind FOR kind IN json_type(record, '$.*') IF kind = 'NULL']))::BIGINT AS null_fields
FROM loads
GROUP BY raw_table, loaded_at
