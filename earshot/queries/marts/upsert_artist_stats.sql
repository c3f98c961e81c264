-- uses: play_deliveries, artist_stats
WITH runs AS (
    FROM (VALUES (1, '2024-04-01'), (2, '2024-04-15'), (3, 'infinity')) AS runs (run, until)
), plays AS (
    SELECT * FROM play_deliveries JOIN runs ON loaded_at < until::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY run, listener_id, played_at_text, track_id
        ORDER BY loaded_at DESC, batch_id DESC, raw_data DESC
    ) = 1
), totals AS (
    SELECT run, listener_id, artist_id, artist_name,
        count(*) AS plays, count(DISTINCT track_id) AS tracks, sum(duration_ms) AS milliseconds
    FROM plays
    GROUP BY ALL
), changes AS (
    SELECT listener_id, artist_id, artist_name, max(run) AS changed_run
    FROM (FROM totals EXCEPT SELECT * REPLACE (run + 1 AS run) FROM totals)
    GROUP BY ALL
)
SELECT a.*, changed_run
FROM artist_stats AS a
JOIN changes AS c ON c.listener_id = a.listener_id AND c.artist_id = a.artist_id
    AND c.artist_name IS NOT DISTINCT FROM a.artist_name
