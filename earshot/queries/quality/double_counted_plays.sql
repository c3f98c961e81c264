-- uses: staged_plays
SELECT listener_id, played_at, track_id, count(*) AS spellings, min(played_at_text) AS first_text,
    max(played_at_text) AS last_text, (sum(duration_ms) - max(duration_ms)) / 60000 AS extra_minutes
FROM staged_plays
WHERE played_at IS NOT NULL
GROUP BY ALL
HAVING spellings > 1
