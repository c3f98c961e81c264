-- uses: play_deliveries, feature_deliveries
WITH stamps AS (
    SELECT unnest(['2024-02-01', '2024-03-01', '2024-04-01', '2024-05-01'])::TIMESTAMP AS stamp
), plays AS (
    SELECT * FROM play_deliveries JOIN stamps ON loaded_at < stamp
    QUALIFY row_number() OVER (
        PARTITION BY stamp, listener_id, played_at_text, track_id
        ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC
    ) = 1
), sounds AS (
    SELECT * FROM feature_deliveries JOIN stamps ON loaded_at < stamp
    QUALIFY row_number() OVER (
        PARTITION BY stamp, track_id ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC
    ) = 1
), observed AS (
    SELECT stamp, listener_id, artist_id,
        first(artist_name ORDER BY played_at DESC NULLS LAST, artist_name NULLS LAST)
            AS artist_name,
        count(*) AS total_plays, count(DISTINCT track_id) AS unique_tracks,
        count(DISTINCT played_at::DATE) AS days_listened, sum(duration_ms) / 60000 AS total_minutes,
        avg(COLUMNS('^(danceability|energy|valence|tempo)$')) AS "avg_\1",
        avg(popularity) AS avg_track_popularity,
        min(played_at) AS first_listened_at, max(played_at) AS last_listened_at
    FROM plays
    LEFT JOIN sounds USING (stamp, track_id)
    WHERE artist_id IS NOT NULL
    GROUP BY stamp, listener_id, artist_id
), opened AS (
    SELECT * FROM observed
    QUALIFY (total_plays, unique_tracks, total_minutes) IS DISTINCT FROM
        lag((total_plays, unique_tracks, total_minutes))
            OVER (PARTITION BY listener_id, artist_id ORDER BY stamp)
)
SELECT * EXCLUDE (stamp),
    md5(json_object('listener_id', listener_id, 'artist_id', artist_id,
        'valid_from', epoch_us(stamp))::VARCHAR) AS scd_id,
    stamp AS updated_at, stamp AS valid_from,
    lead(stamp) OVER (PARTITION BY listener_id, artist_id ORDER BY stamp) AS valid_to
FROM opened
