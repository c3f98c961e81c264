-- uses: flatten_plays, staged_plays
WITH pulls AS (
    SELECT pulled.listener_id, pull_id, count(*) AS pulled_plays,
        count(known.listener_id) AS stored_plays,
        min(make_timestamp(epoch_us(try_cast(
            regexp_replace(pulled.played_at, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ
        )))) AS oldest_pulled_at
    FROM flatten_plays AS pulled
    LEFT JOIN staged_plays AS known ON known.listener_id = pulled.listener_id
        AND known.played_at_text IS NOT DISTINCT FROM pulled.played_at
        AND known.track_id IS NOT DISTINCT FROM pulled.track_id
    GROUP BY ALL
), newest AS (
    SELECT listener_id, max(played_at) AS newest_stored_at FROM staged_plays GROUP BY ALL
)
SELECT *, coalesce(oldest_pulled_at > newest_stored_at, false) AS possible_gap
FROM pulls
LEFT JOIN newest USING (listener_id)
