-- uses: flatten_playlists
WITH newest AS (
    SELECT listener_id, first(pull_id ORDER BY extracted_at DESC, pull_id DESC) AS pull_id
    FROM flatten_playlists
    GROUP BY listener_id
)
SELECT * FROM flatten_playlists
SEMI JOIN newest USING (listener_id, pull_id)
WHERE playlist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listener_id, playlist_id ORDER BY page_offset, item_index
) = 1
