-- uses: current_playlists, current_entries
SELECT listener_id, playlist_id, pull_id, name, snapshot_id, total_tracks,
    count(track_id) AS stored_entries, sum(duration_ms) / 60000 AS total_minutes
FROM current_playlists
LEFT JOIN current_entries USING (listener_id, pull_id, playlist_id)
GROUP BY ALL
