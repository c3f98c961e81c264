-- uses: enriched_plays
SELECT listener_id, artist_id, artist_name, count(*) AS total_plays,
    count(DISTINCT track_id) AS unique_tracks, count(DISTINCT play_date) AS days_listened,
    sum(duration_ms) / 60000 AS total_minutes,
    avg(COLUMNS('^(danceability|energy|valence|tempo)$')) AS "avg_\1",
    avg(popularity) AS avg_track_popularity,
    min(played_at) AS first_listened_at, max(played_at) AS last_listened_at
FROM enriched_plays
WHERE artist_id IS NOT NULL
GROUP BY listener_id, artist_id, artist_name
