-- uses: current_play_deliveries
WITH original AS (
    SELECT played_at::DATE AS play_date, count(*) AS rows_before FROM play_deliveries GROUP BY ALL
), compacted AS (
    SELECT played_at::DATE AS play_date, count(*) AS rows_after,
        count(DISTINCT listener_id) AS listeners, min(loaded_at) AS oldest_loaded_at
    FROM current_play_deliveries
    GROUP BY ALL
)
SELECT original.*, compacted.* EXCLUDE (play_date)
FROM original
JOIN compacted ON compacted.play_date IS NOT DISTINCT FROM original.play_date
