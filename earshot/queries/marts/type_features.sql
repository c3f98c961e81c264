-- uses: feature_deliveries
SELECT * EXCLUDE (raw_data, payload) FROM feature_deliveries
