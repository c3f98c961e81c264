-- uses: flatten_playlist_tracks, current_playlists
SELECT * FROM flatten_playlist_tracks
SEMI JOIN current_playlists USING (listener_id, pull_id, playlist_id)
