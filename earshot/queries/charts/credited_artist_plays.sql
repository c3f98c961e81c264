-- uses: current_play_deliveries
WITH credits AS (
    SELECT listener_id, track_id, ids[1] AS lead_id, unnest(list_distinct(ids)) AS artist_id
    FROM (
        SELECT *, json_extract_string(payload, '$.artist_ids[*]') AS ids
        FROM current_play_deliveries
    )
)
SELECT artist_id, count(*) FILTER (artist_id = lead_id) AS lead_plays,
    count(*) - lead_plays AS guest_plays, count(DISTINCT listener_id) AS listeners,
    count(DISTINCT track_id) AS tracks
FROM credits
WHERE artist_id IS NOT NULL
GROUP BY artist_id
