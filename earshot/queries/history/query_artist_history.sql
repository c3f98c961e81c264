-- uses: artist_snapshot
WITH now AS (
    SELECT listener_id, artist_id, artist_name, total_plays,
        row_number() OVER (PARTITION BY listener_id ORDER BY total_plays DESC, artist_id)::INT
            AS rank
    FROM artist_snapshot
    WHERE valid_to IS NULL
), past AS (
    SELECT listener_id, artist_id, artist_name AS past_name, total_plays AS past_plays,
        row_number() OVER (PARTITION BY listener_id ORDER BY total_plays DESC, artist_id)::INT
            AS past_rank
    FROM artist_snapshot
    WHERE valid_from <= '2024-03-01' AND (valid_to IS NULL OR valid_to > '2024-03-01')
)
SELECT * FROM now LEFT JOIN past USING (listener_id, artist_id)
