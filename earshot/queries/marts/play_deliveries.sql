-- Every delivery of a play, with its payload typed.
WITH objects AS (
    SELECT *,
        CASE WHEN NOT json_valid(raw_data) THEN NULL
            WHEN json_type(raw_data) = 'OBJECT' THEN raw_data::JSON END AS payload
    FROM raw_plays
), texts AS (
    SELECT *, payload ->> 'played_at' AS played_at_text FROM objects
)
SELECT listener_id, played_at_text,
    CASE
        WHEN played_at_text SIMILAR TO '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)'
            THEN make_timestamp(epoch_us(try_cast(played_at_text AS TIMESTAMPTZ)))
        WHEN played_at_text SIMILAR TO '\d{4}-\d\d-\d\d(T[\d:.]+)?'
            THEN try_cast(played_at_text AS TIMESTAMP)
    END AS played_at,
    payload ->> 'track_id' AS track_id,
    payload ->> 'track_name' AS track_name,
    try_cast(payload ->> 'duration_ms' AS BIGINT) AS duration_ms,
    CASE payload ->> 'explicit' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_explicit,
    try_cast(payload ->> 'popularity' AS BIGINT) AS popularity,
    payload ->> 'album_id' AS album_id,
    payload ->> 'album_name' AS album_name,
    payload ->> 'artist_id' AS artist_id,
    payload ->> 'artist_name' AS artist_name,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    batch_id, raw_data, payload
FROM texts
