-- uses: staged_plays
-- Each timed play once per genre of its artist, with the fraction that falls to that genre.
WITH artist_genre AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY artist_id) AS fraction
    FROM (SELECT DISTINCT artist_id, unnest(genres) AS genre FROM artist_genres)
    WHERE genre <> ''
)
SELECT listener_id, played_at, genre, fraction
FROM staged_plays
JOIN artist_genre USING (artist_id)
WHERE played_at IS NOT NULL
