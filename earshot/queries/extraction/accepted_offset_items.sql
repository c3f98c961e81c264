-- uses: offset_responses, scan_offset_pages
SELECT * EXCLUDE (items), unnest(items) AS item,
    (generate_subscripts(items, 1) - 1)::INT AS item_index
FROM (
    SELECT page.* EXCLUDE (response), json_extract(response, '$.items[*]') AS items
    FROM offset_responses AS page
    JOIN scan_offset_pages AS scanned USING (collection, listener_id, pull_id, page_offset)
    WHERE accepted AND page.playlist_id IS NOT DISTINCT FROM scanned.playlist_id
)
