-- uses: feature_deliveries
SELECT * FROM feature_deliveries
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC
) = 1
