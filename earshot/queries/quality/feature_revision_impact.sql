-- uses: feature_deliveries, track_moods, staged_plays
WITH first_loads AS (
    SELECT track_id, energy AS first_energy, valence AS first_valence,
        CASE
            WHEN energy IS NULL THEN 'neutral'
            WHEN valence >= 0.6 THEN if(energy >= 0.6, 'happy', 'peaceful')
            WHEN valence < 0.4 THEN if(energy >= 0.6, 'angry', if(energy < 0.4, 'sad', 'neutral'))
            ELSE 'neutral'
        END AS first_mood
    FROM feature_deliveries
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY loaded_at, batch_id, raw_data) = 1
)
SELECT track_id, first_energy, first_valence, energy, valence, first_mood, mood,
    count(listener_id) AS plays,
    count(listener_id) FILTER (first_mood <> mood) AS reclassified_plays
FROM first_loads
JOIN track_moods USING (track_id)
LEFT JOIN staged_plays USING (track_id)
WHERE first_energy IS DISTINCT FROM energy OR first_valence IS DISTINCT FROM valence
GROUP BY ALL
