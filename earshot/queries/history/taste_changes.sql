-- uses: artist_snapshot
SELECT this.listener_id, this.artist_id, this.valid_from, this.artist_name, this.total_plays,
    earlier.valid_from AS previous_valid_from,
    this.total_plays - earlier.total_plays AS plays_change,
    this.unique_tracks - earlier.unique_tracks AS tracks_change,
    this.total_minutes - earlier.total_minutes AS minutes_change
FROM artist_snapshot AS this
LEFT JOIN artist_snapshot AS earlier ON earlier.listener_id = this.listener_id
    AND earlier.artist_id = this.artist_id AND earlier.valid_to = this.valid_from
