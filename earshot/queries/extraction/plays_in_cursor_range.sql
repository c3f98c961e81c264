-- uses: staged_plays
SELECT listener_id,
    row_number() OVER (
        PARTITION BY listener_id ORDER BY played_at DESC, track_id NULLS FIRST, played_at_text
    )::INT AS rank,
    played_at, track_id, track_name, artist_name
FROM staged_plays
WHERE played_at > '2024-03-01' AND played_at < '2024-04-01'
QUALIFY rank <= 50
