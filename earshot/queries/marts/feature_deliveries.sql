-- Every delivery of audio features, with its payload typed.
WITH objects AS (
    SELECT *,
        CASE WHEN NOT json_valid(raw_data) THEN NULL
            WHEN json_type(raw_data) = 'OBJECT' THEN raw_data::JSON END AS payload
    FROM raw_features
), numbers AS (
    SELECT *, [
        if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL)
        FOR text IN json_extract_string(payload, [
            'danceability', 'energy', 'loudness', 'speechiness', 'acousticness',
            'instrumentalness', 'liveness', 'valence', 'tempo'
        ])
    ] AS finite
    FROM objects
)
SELECT payload ->> 'track_id' AS track_id,
    finite[1] AS danceability,
    finite[2] AS energy,
    try_cast(payload ->> 'key' AS BIGINT) AS musical_key,
    finite[3] AS loudness,
    try_cast(payload ->> 'mode' AS BIGINT) AS mode,
    finite[4] AS speechiness,
    finite[5] AS acousticness,
    finite[6] AS instrumentalness,
    finite[7] AS liveness,
    finite[8] AS valence,
    finite[9] AS tempo,
    try_cast(payload ->> 'time_signature' AS BIGINT) AS time_signature,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    batch_id, raw_data, payload
FROM numbers
