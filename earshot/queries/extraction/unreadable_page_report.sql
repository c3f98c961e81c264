WITH saved AS (
    SELECT DISTINCT 'plays' AS collection, 'items' AS list_key, * FROM play_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'features' AS collection, 'audio_features' AS list_key, * FROM feature_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'playlists' AS collection, 'items' AS list_key, * FROM playlist_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'playlist_items' AS collection, 'items' AS list_key, * FROM playlist_item_pages
)
SELECT collection, make_timestamp(epoch_us(extracted_at))::DATE AS extracted_on,
    CASE WHEN body IS NULL THEN 'no body'
        WHEN NOT json_valid(body) THEN 'not JSON'
        WHEN json_type(body, list_key) IS DISTINCT FROM 'ARRAY' THEN 'no list' END AS reason,
    count(*) AS pages, count(DISTINCT (listener_id, pull_id)) AS pulls
FROM saved
WHERE reason IS NOT NULL
GROUP BY ALL
