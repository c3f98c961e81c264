-- uses: flatten_playlist_tracks
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size
    FROM (SELECT DISTINCT playlist_id, track_id FROM flatten_playlist_tracks)
)
SELECT a.playlist_id, b.playlist_id AS other_playlist_id, count(*) AS shared_tracks,
    a.size + b.size - count(*) AS all_tracks, shared_tracks / all_tracks AS similarity
FROM members AS a
JOIN members AS b ON b.track_id = a.track_id AND a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, a.size, b.size
HAVING 5 * shared_tracks >= 4 * all_tracks
