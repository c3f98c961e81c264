-- uses: play_deliveries
SELECT DISTINCT unnest(json_extract_string(payload, '$.artist_ids[*]')) AS artist_id
FROM play_deliveries
