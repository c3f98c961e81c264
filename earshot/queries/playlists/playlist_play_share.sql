-- uses: staged_plays, current_entries
WITH saved AS (
    SELECT listener_id, track_id, min(added_at) AS saved_at, true AS is_saved
    FROM current_entries
    GROUP BY listener_id, track_id
)
SELECT listener_id, count(loaded_at) AS plays, count(loaded_at) FILTER (is_saved) AS saved_plays,
    count(*) FILTER (played_at >= saved_at) AS plays_after_saving,
    saved_plays / plays AS saved_share,
    count(DISTINCT track_id) FILTER (is_saved) AS saved_tracks,
    count(*) FILTER (loaded_at IS NULL) AS unplayed_saved_tracks
FROM staged_plays
FULL JOIN saved USING (listener_id, track_id)
GROUP BY listener_id
HAVING plays > 0
