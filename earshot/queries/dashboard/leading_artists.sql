-- uses: artist_stats
SELECT *,
    row_number() OVER (
        PARTITION BY listener_id ORDER BY total_plays DESC, artist_id, artist_name NULLS FIRST
    )::INT AS rank
FROM artist_stats
QUALIFY rank <= 20
