-- uses: accepted_offset_items
SELECT listener_id, pull_id, playlist_id, page_offset, page_offset::BIGINT + item_index AS position,
    item ->> '$.track.id' AS track_id,
    item ->> '$.track.name' AS track_name,
    item ->> '$.track.artists[0].id' AS artist_id,
    item ->> '$.track.artists[0].name' AS artist_name,
    item ->> '$.track.album.name' AS album_name,
    try_cast(item ->> '$.track.duration_ms' AS BIGINT) AS duration_ms,
    make_timestamp(epoch_us(try_cast(
        regexp_replace(item ->> '$.added_at', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ
    ))) AS added_at,
    item ->> '$.added_by.id' AS added_by,
    extracted_at
FROM accepted_offset_items
WHERE collection = 'playlist_items' AND (item ->> '$.track.id') <> ''
