-- uses: play_deliveries
SELECT * FROM play_deliveries
QUALIFY row_number() OVER (
    PARTITION BY listener_id, played_at_text, track_id
    ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC
) = 1
