-- uses: genre_plays
WITH weekly AS (
    SELECT listener_id, date_trunc('week', played_at)::DATE AS week_start, genre, count(*) AS plays
    FROM genre_plays
    GROUP BY ALL
), leaders AS (
    SELECT listener_id, week_start, first(genre ORDER BY plays DESC, genre) AS genre
    FROM weekly
    GROUP BY listener_id, week_start
), openings AS (
    SELECT * FROM leaders
    QUALIFY genre IS DISTINCT FROM lag(genre) OVER (PARTITION BY listener_id ORDER BY week_start)
), versions AS (
    SELECT listener_id, week_start AS valid_from,
        lead(week_start) OVER (PARTITION BY listener_id ORDER BY week_start) AS valid_to, genre
    FROM openings
)
SELECT versions.*, count(*) AS active_weeks
FROM versions
JOIN leaders ON leaders.listener_id = versions.listener_id
    AND valid_from <= week_start AND week_start < coalesce(valid_to, 'infinity')
GROUP BY ALL
