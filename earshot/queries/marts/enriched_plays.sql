-- uses: staged_plays, track_moods
SELECT play.* EXCLUDE (loaded_at), danceability, energy, valence, tempo, acousticness,
    instrumentalness, speechiness, liveness, loudness, coalesce(mood, 'neutral') AS mood,
    played_at::DATE AS play_date, hour(played_at)::INT AS play_hour,
    dayofweek(played_at)::INT AS play_day_of_week
FROM staged_plays AS play
LEFT JOIN track_moods AS sound ON sound.track_id = play.track_id
