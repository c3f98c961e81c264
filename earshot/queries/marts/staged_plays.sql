-- uses: current_play_deliveries
SELECT * EXCLUDE (batch_id, raw_data, payload) FROM current_play_deliveries
