-- uses: play_deliveries
WITH deliveries AS (
    SELECT loaded_at::DATE AS load_date,
        (epoch_us(loaded_at) - epoch_us(played_at)) / 3600e6 AS delay,
        row_number() OVER (
            PARTITION BY listener_id, played_at_text, track_id ORDER BY loaded_at
        ) = 1 AS is_new
    FROM play_deliveries
)
SELECT load_date, count(*) AS delivered_rows, count(*) FILTER (is_new) AS new_plays,
    count(*) FILTER (NOT is_new) AS repeat_rows,
    count(*) FILTER (is_new AND delay > 48) AS late_plays,
    max(delay) FILTER (is_new) AS max_delay_hours
FROM deliveries
GROUP BY load_date
