-- uses: play_deliveries
SELECT * EXCLUDE (raw_data, payload) FROM play_deliveries
