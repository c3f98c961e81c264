-- uses: staged_plays
WITH counted AS (
    SELECT date_trunc('week', played_at)::DATE AS week_start, artist_id,
        min(artist_name) AS artist_name, count(*) AS plays, count(DISTINCT listener_id) AS listeners
    FROM staged_plays
    WHERE played_at IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY ALL
), chart AS (
    SELECT week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist_id)::INT AS rank,
        * EXCLUDE (week_start)
    FROM counted
    QUALIFY rank <= 50
)
SELECT this.*, max(past.rank) FILTER (past.week_start = this.week_start - 7) AS previous_rank,
    count(*) AS weeks_on_chart
FROM chart AS this
JOIN chart AS past ON past.artist_id = this.artist_id AND past.week_start <= this.week_start
GROUP BY ALL
