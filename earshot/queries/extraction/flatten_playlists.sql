-- uses: accepted_offset_items
SELECT listener_id, pull_id, page_offset, item_index,
    item ->> '$.id' AS playlist_id,
    item ->> '$.name' AS name,
    if(json_exists(item, '$.description'), item ->> '$.description', '') AS description,
    item ->> '$.owner.id' AS owner_id,
    if(json_exists(item, '$.owner.display_name'),
        item ->> '$.owner.display_name', '') AS owner_name,
    if(json_exists(item, '$.public'), try_cast(item ->> '$.public' AS BOOLEAN), false) AS public,
    if(json_exists(item, '$.collaborative'),
        try_cast(item ->> '$.collaborative' AS BOOLEAN), false) AS collaborative,
    try_cast(item ->> '$.tracks.total' AS BIGINT) AS total_tracks,
    item ->> '$.snapshot_id' AS snapshot_id,
    extracted_at
FROM accepted_offset_items
WHERE collection = 'playlists'
