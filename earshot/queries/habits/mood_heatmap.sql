-- uses: enriched_plays
WITH cells AS (
    SELECT listener_id, if(energy = 1, 9, floor(10 * energy))::INT AS energy_bin,
        if(valence = 1, 9, floor(10 * valence))::INT AS valence_bin,
        count(*) AS plays, count(DISTINCT track_id) AS tracks
    FROM enriched_plays
    WHERE energy BETWEEN 0 AND 1 AND valence BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT *, plays / sum(plays) OVER (PARTITION BY listener_id) AS share FROM cells
