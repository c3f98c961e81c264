-- uses: play_deliveries, feature_deliveries, flatten_plays, landed_features
-- The staged plays with their energy at both snapshots: before and after the new pages are landed.
WITH stamps AS (
    FROM (VALUES (TIMESTAMP '2024-04-29', false), (TIMESTAMP '2024-05-02', true))
        AS stamps (stamp, with_landed)
), deliveries AS (
    SELECT *, false AS landed FROM play_deliveries
    UNION ALL BY NAME
    SELECT listener_id, played_at AS played_at_text, track_id, artist_id, artist_name, track_name,
        album_name, duration_ms, explicit AS is_explicit, extracted_at AS loaded_at, true AS landed,
        make_timestamp(epoch_us(try_cast(
            regexp_replace(played_at, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ
        ))) AS played_at
    FROM flatten_plays
), plays AS (
    SELECT * FROM deliveries JOIN stamps ON landed <= with_landed
    QUALIFY row_number() OVER (
        PARTITION BY stamp, listener_id, played_at_text, track_id
        ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC
    ) = 1
), sounds AS (
    SELECT stamp, track_id, energy
    FROM (
        SELECT *, false AS landed FROM feature_deliveries
        UNION ALL BY NAME
        SELECT track_id, energy, extracted_at AS loaded_at, true AS landed FROM landed_features
    )
    JOIN stamps ON landed <= with_landed
    QUALIFY row_number() OVER (
        PARTITION BY stamp, track_id ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC
    ) = 1
)
SELECT * FROM plays LEFT JOIN sounds USING (stamp, track_id)
