-- uses: play_responses
WITH RECURSIVE saved AS (
    SELECT listener_id, pull_id, page_no,
        coalesce(json_array_length(response, '$.items'), 0)::INT AS item_count,
        response ->> '$.cursors.before' AS before_cursor
    FROM play_responses
), walk AS (
    SELECT *, item_count::BIGINT AS held FROM saved WHERE page_no = 0 AND item_count > 0
    UNION ALL
    SELECT saved.*, walk.held + saved.item_count
    FROM walk
    JOIN saved ON saved.listener_id = walk.listener_id AND saved.pull_id = walk.pull_id
        AND saved.page_no = walk.page_no + 1
    WHERE walk.before_cursor <> '' AND walk.held < 200 AND saved.item_count > 0
)
SELECT saved.*, walk.held IS NOT NULL AS accepted
FROM saved
LEFT JOIN walk USING (listener_id, pull_id, page_no)
