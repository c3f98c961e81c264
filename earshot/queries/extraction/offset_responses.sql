-- Each distinct playlist page and entry page, with its body as JSON if it is readable.
SELECT DISTINCT collection, step, listener_id, pull_id, playlist_id, page_offset,
    make_timestamp(epoch_us(extracted_at)) AS extracted_at,
    CASE WHEN json_valid(body) THEN body::JSON END AS response
FROM (
    SELECT 'playlists' AS collection, 50 AS step, * FROM playlist_pages
    UNION ALL BY NAME
    SELECT 'playlist_items' AS collection, 100 AS step, * FROM playlist_item_pages
)
