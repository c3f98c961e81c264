-- uses: play_responses
-- A flat record for every item of every distinct play page.
SELECT listener_id, pull_id, page_no, (place - 1)::INT AS item_index,
    item ->> '$.played_at' AS played_at,
    item ->> '$.track.id' AS track_id,
    item ->> '$.track.name' AS track_name,
    item ->> '$.track.uri' AS track_uri,
    try_cast(item ->> '$.track.duration_ms' AS BIGINT) AS duration_ms,
    if(json_exists(item, '$.track.explicit'),
        try_cast(item ->> '$.track.explicit' AS BOOLEAN), false) AS explicit,
    if(json_exists(item, '$.track.popularity'),
        try_cast(item ->> '$.track.popularity' AS BIGINT), 0) AS popularity,
    item ->> '$.track.album.id' AS album_id,
    item ->> '$.track.album.name' AS album_name,
    item ->> '$.track.album.release_date' AS album_release_date,
    item ->> '$.track.artists[0].id' AS artist_id,
    item ->> '$.track.artists[0].name' AS artist_name,
    coalesce(array_to_string(
        [coalesce(a ->> 'id', '') FOR a IN json_extract(item, '$.track.artists[*]')], '|'
    ), '') AS artist_ids,
    coalesce(array_to_string(
        [coalesce(a ->> 'name', '') FOR a IN json_extract(item, '$.track.artists[*]')], '|'
    ), '') AS artist_names,
    item ->> '$.track.preview_url' AS preview_url,
    extracted_at
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (
        SELECT * EXCLUDE (response), json_extract(response, '$.items[*]') AS items
        FROM play_responses
    )
)
