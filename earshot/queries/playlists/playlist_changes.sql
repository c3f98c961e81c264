-- uses: flatten_playlist_tracks
WITH pulls AS (
    SELECT listener_id, playlist_id, pull_id, max(extracted_at) AS pulled_at,
        list(track_id) AS tracks
    FROM flatten_playlist_tracks
    GROUP BY ALL
), compared AS (
    SELECT *, lag(pull_id) OVER in_order AS previous_pull_id, lag(tracks) OVER in_order AS earlier
    FROM pulls
    WINDOW in_order AS (PARTITION BY listener_id, playlist_id ORDER BY pulled_at, pull_id)
), counted AS (
    SELECT listener_id, playlist_id, pull_id, track_id, previous_pull_id,
        len([t FOR t IN earlier IF t = track_id]) AS entries_before,
        len([t FOR t IN tracks IF t = track_id]) AS entries_after
    FROM (SELECT *, unnest(list_distinct(tracks || earlier)) AS track_id FROM compared)
    WHERE previous_pull_id IS NOT NULL
)
SELECT *, if(entries_after > entries_before, 'added', 'removed') AS change
FROM counted
WHERE entries_after <> entries_before
