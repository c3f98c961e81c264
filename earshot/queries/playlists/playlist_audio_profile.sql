-- uses: current_entries, track_moods
WITH sounded AS (
    SELECT *, coalesce(mood, 'neutral') AS entry_mood,
        count(*) OVER (PARTITION BY listener_id, playlist_id, coalesce(mood, 'neutral')) AS in_mood
    FROM current_entries
    LEFT JOIN track_moods USING (track_id)
)
SELECT listener_id, playlist_id, count(*) AS entries, count(mood) AS entries_with_features,
    count(DISTINCT artist_id) AS unique_artists, avg(energy) AS avg_energy,
    avg(valence) AS avg_valence, avg(danceability) AS avg_danceability, avg(tempo) AS avg_tempo,
    first(entry_mood ORDER BY in_mood DESC, entry_mood) AS dominant_mood
FROM sounded
GROUP BY listener_id, playlist_id
