-- uses: play_deliveries
WITH latest AS (
    SELECT track_id, json_extract_string(payload, '$.artist_ids[*]') AS ids,
        json_extract_string(payload, '$.artist_names[*]') AS names
    FROM play_deliveries
    WHERE track_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY track_id ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC
    ) = 1
)
SELECT track_id, (place - 1)::INT AS position, ids[place] AS artist_id,
    names[place] AS artist_name, place = 1 AS is_primary
FROM (SELECT *, generate_subscripts(ids, 1) AS place FROM latest)
