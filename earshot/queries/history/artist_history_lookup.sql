-- uses: staged_plays, artist_snapshot
SELECT play.listener_id, played_at_text, track_id, played_at, play.artist_id, valid_from,
    total_plays AS known_plays, unique_tracks AS known_tracks, total_minutes AS known_minutes
FROM staged_plays AS play
LEFT JOIN artist_snapshot AS known ON known.listener_id = play.listener_id
    AND known.artist_id = play.artist_id
    AND valid_from <= played_at AND played_at < coalesce(valid_to, 'infinity')
