-- uses: enriched_plays
SELECT listener_id, count(*) AS plays, avg(energy) AS avg_energy,
    avg(danceability) AS avg_danceability, avg(valence) AS avg_valence,
    avg(acousticness) AS avg_acousticness, avg(speechiness) AS avg_speechiness,
    avg(instrumentalness) AS avg_instrumentalness
FROM enriched_plays
GROUP BY listener_id
