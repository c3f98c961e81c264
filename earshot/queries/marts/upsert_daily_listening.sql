-- uses: play_deliveries, daily_listening
WITH first_loads AS (
    SELECT listener_id, played_at::DATE AS play_date, min(loaded_at) AS first_load
    FROM play_deliveries
    GROUP BY ALL
)
SELECT d.*,
    CASE WHEN first_load < '2024-04-01' THEN 1 WHEN first_load < '2024-04-15' THEN 2 ELSE 3 END
        AS first_run
FROM daily_listening AS d
JOIN first_loads AS f
    ON f.listener_id = d.listener_id AND f.play_date IS NOT DISTINCT FROM d.play_date
