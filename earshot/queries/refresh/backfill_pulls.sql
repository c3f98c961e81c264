-- uses: play_deliveries, play_items, scan_play_pages, flatten_features
WITH RECURSIVE walk AS (
    SELECT * FROM scan_play_pages WHERE page_no = 0 AND item_count > 0
    UNION ALL
    SELECT saved.*
    FROM walk
    JOIN scan_play_pages AS saved ON saved.listener_id = walk.listener_id
        AND saved.pull_id = walk.pull_id AND saved.page_no = walk.page_no + 1
    WHERE walk.before_cursor <> '' AND saved.item_count > 0
), pulled AS (
    SELECT play_items.*, NOT accepted AS beyond_cap
    FROM play_items JOIN walk USING (listener_id, pull_id, page_no)
), deliveries AS (
    SELECT *, false AS beyond_cap FROM play_deliveries
    UNION ALL BY NAME
    SELECT listener_id, played_at AS played_at_text, track_id, artist_id, artist_name, track_name,
        album_name, duration_ms, explicit AS is_explicit, extracted_at AS loaded_at, beyond_cap,
        make_timestamp(epoch_us(try_cast(
            regexp_replace(played_at, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ
        ))) AS played_at
    FROM pulled
), staged AS (
    SELECT *, bool_and(beyond_cap) OVER play AS recovered
    FROM deliveries
    WINDOW play AS (PARTITION BY listener_id, played_at_text, track_id)
    QUALIFY row_number() OVER (play ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC) = 1
), figures AS (
    SELECT listener_id, count(*) FILTER (beyond_cap) AS backfilled_plays FROM pulled GROUP BY ALL
    UNION ALL BY NAME
    SELECT listener_id, count(*) AS backfilled_features
    FROM flatten_features
    SEMI JOIN (
        SELECT listener_id, pull_id, track_id FROM pulled GROUP BY ALL HAVING bool_and(beyond_cap)
    ) USING (listener_id, pull_id, track_id)
    WHERE track_id <> ''
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT listener_id, count(*) FILTER (recovered) AS recovered_plays,
        count(DISTINCT (artist_id, artist_name)) FILTER (artist_id IS NOT NULL) AS artist_rows,
        count(DISTINCT (track_id, track_name, artist_name, album_name, duration_ms, is_explicit))
            FILTER (track_id IS NOT NULL) AS track_rows,
        count(DISTINCT [played_at::DATE]) AS daily_rows,
        count(played_at) - count(*) FILTER (date_diff('minute', previous_at, played_at) <= 30)
            AS session_rows,
        count(*) AS total_plays
    FROM (
        SELECT *, lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at) AS previous_at
        FROM staged
    )
    GROUP BY ALL
)
SELECT listener_id, coalesce(max(COLUMNS(* EXCLUDE (listener_id))), 0)
FROM (SELECT DISTINCT listener_id FROM play_pages)
LEFT JOIN figures USING (listener_id)
GROUP BY listener_id
