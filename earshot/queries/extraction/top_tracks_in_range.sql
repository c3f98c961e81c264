-- uses: staged_plays
SELECT listener_id,
    row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_id)::INT AS rank,
    track_id, min(track_name) AS track_name, count(*) AS plays
FROM staged_plays
WHERE track_id IS NOT NULL AND played_at > '2024-03-29' AND played_at <= '2024-04-28'
GROUP BY listener_id, track_id
QUALIFY rank <= 50
