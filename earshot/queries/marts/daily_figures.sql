-- uses: enriched_plays
-- The daily measures on three calendars: per listener in UTC, per listener in local time, pooled.
WITH dated AS (
    SELECT 'utc' AS calendar, listener_id AS owner, played_at AS clock, * FROM enriched_plays
    UNION ALL
    SELECT 'local', listener_id, timezone('America/New_York', timezone('UTC', played_at)), *
    FROM enriched_plays
    UNION ALL
    SELECT 'pooled', NULL, played_at, * FROM enriched_plays
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY calendar, owner, clock::DATE, mood) AS mood_plays,
        count(*) OVER (PARTITION BY calendar, owner, clock::DATE, artist_name) AS name_plays
    FROM dated
)
SELECT calendar, owner AS listener_id, clock::DATE AS play_date,
    count(DISTINCT counted.listener_id) AS listeners, count(*) AS tracks_played,
    count(DISTINCT track_id) AS unique_tracks, count(DISTINCT artist_id) AS unique_artists,
    sum(duration_ms) / 60000 AS total_minutes, avg(energy) AS avg_energy,
    avg(valence) AS avg_valence, avg(danceability) AS avg_danceability, avg(tempo) AS avg_tempo,
    first(mood ORDER BY mood_plays DESC, mood) AS dominant_mood,
    first(artist_name ORDER BY artist_name IS NULL, name_plays DESC, artist_name) AS top_artist,
    min(hour(clock))::INT AS first_hour, max(hour(clock))::INT AS last_hour
FROM counted
GROUP BY calendar, owner, clock::DATE
