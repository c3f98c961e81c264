-- uses: staged_plays
SELECT listener_id,
    row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_id)::INT AS rank,
    artist_id, min(artist_name) AS artist_name, count(*) AS plays
FROM staged_plays
WHERE artist_id IS NOT NULL AND played_at > '2024-03-29' AND played_at <= '2024-04-28'
GROUP BY listener_id, artist_id
QUALIFY rank <= 50
