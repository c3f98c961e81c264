-- uses: enriched_plays
SELECT listener_id, play_day_of_week, play_hour, mood, count(*) AS plays,
    avg(energy) AS avg_energy, avg(valence) AS avg_valence
FROM enriched_plays
WHERE played_at IS NOT NULL
GROUP BY ALL
