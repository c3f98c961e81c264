-- uses: offset_responses
WITH RECURSIVE saved AS (
    SELECT collection, listener_id, pull_id, playlist_id, page_offset,
        coalesce(json_array_length(response, '$.items'), 0)::INT AS item_count,
        coalesce(try_cast(response ->> 'total' AS BIGINT), 0) AS total,
        step, dense_rank() OVER (ORDER BY collection, listener_id, pull_id, playlist_id) AS walk_no
    FROM offset_responses
), walk AS (
    SELECT * FROM saved WHERE page_offset = 0 AND item_count > 0
    UNION ALL
    SELECT saved.*
    FROM walk
    JOIN saved ON saved.walk_no = walk.walk_no AND saved.page_offset = walk.page_offset + walk.step
    WHERE saved.page_offset < walk.total AND saved.item_count > 0
)
SELECT saved.* EXCLUDE (step, walk_no), walk.step IS NOT NULL AS accepted
FROM saved
LEFT JOIN walk USING (walk_no, page_offset)
