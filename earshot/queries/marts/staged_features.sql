-- uses: current_feature_deliveries
SELECT * EXCLUDE (batch_id, raw_data, payload) FROM current_feature_deliveries
