-- uses: play_responses, scan_play_pages, accepted_offset_items
WITH items AS (
    SELECT unnest(json_extract(response, '$.items[*]')) AS item, extracted_at
    FROM play_responses JOIN scan_play_pages USING (listener_id, pull_id, page_no)
    WHERE accepted
    UNION ALL
    SELECT item, extracted_at FROM accepted_offset_items
    WHERE collection = 'playlist_items' AND (item ->> '$.track.id') <> ''
), sightings AS (
    SELECT 'track' AS kind, item ->> '$.track.id' AS id, item ->> '$.track.name' AS name,
        item ->> '$.track.album.name' AS album_name,
        try_cast(item ->> '$.track.duration_ms' AS BIGINT) AS duration_ms,
        item ->> '$.track.artists[0].id' AS artist_id, extracted_at
    FROM items
    UNION ALL BY NAME
    SELECT 'artist' AS kind, credit ->> 'id' AS id, credit ->> 'name' AS name, extracted_at
    FROM (SELECT unnest(json_extract(item, '$.track.artists[*]')) credit, extracted_at FROM items)
)
SELECT kind, id,
    any_value(name ORDER BY extracted_at DESC, name) AS name,
    any_value(album_name ORDER BY extracted_at DESC, album_name) AS album_name,
    any_value(duration_ms ORDER BY extracted_at DESC, duration_ms) AS duration_ms,
    any_value(artist_id ORDER BY extracted_at DESC, artist_id) AS artist_id,
    count(DISTINCT name) AS known_names,
    min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at
FROM sightings
WHERE id <> ''
GROUP BY kind, id
