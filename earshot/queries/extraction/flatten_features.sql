WITH lists AS (
    SELECT * EXCLUDE (body),
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.audio_features[*]') AS items
    FROM (SELECT DISTINCT * FROM feature_pages)
), answers AS (
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM lists
)
SELECT listener_id, pull_id, page_no, (place - 1)::INT AS item_index, item ->> 'id' AS track_id,
    try_cast(item ->> 'danceability' AS DOUBLE) AS danceability,
    try_cast(item ->> 'energy' AS DOUBLE) AS energy,
    try_cast(item ->> 'key' AS BIGINT) AS key,
    try_cast(item ->> 'loudness' AS DOUBLE) AS loudness,
    try_cast(item ->> 'mode' AS BIGINT) AS mode,
    try_cast(item ->> 'speechiness' AS DOUBLE) AS speechiness,
    try_cast(item ->> 'acousticness' AS DOUBLE) AS acousticness,
    try_cast(item ->> 'instrumentalness' AS DOUBLE) AS instrumentalness,
    try_cast(item ->> 'liveness' AS DOUBLE) AS liveness,
    try_cast(item ->> 'valence' AS DOUBLE) AS valence,
    try_cast(item ->> 'tempo' AS DOUBLE) AS tempo,
    try_cast(item ->> 'duration_ms' AS BIGINT) AS duration_ms,
    try_cast(item ->> 'time_signature' AS BIGINT) AS time_signature,
    make_timestamp(epoch_us(extracted_at)) AS extracted_at
FROM answers
WHERE json_type(item) <> 'NULL'
