-- uses: genre_plays
WITH weighted AS (
    SELECT listener_id, grain, date_trunc(grain, played_at)::DATE AS period_start, genre,
        sum(fraction) AS weighted_plays
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM genre_plays)
    GROUP BY ALL
), shares AS (
    SELECT *,
        weighted_plays / sum(weighted_plays) OVER (PARTITION BY listener_id, grain, period_start)
            AS share
    FROM weighted
), carried AS (
    SELECT listener_id, grain, (period_start + ('1 ' || grain)::INTERVAL)::DATE AS period_start,
        genre, share AS previous_share
    FROM shares
), compared AS (
    SELECT listener_id, grain, period_start, genre, coalesce(weighted_plays, 0) AS weighted_plays,
        coalesce(share, 0) AS share, coalesce(previous_share, 0) AS previous_share
    FROM shares
    FULL JOIN carried USING (listener_id, grain, period_start, genre)
)
SELECT *, if(abs(share - previous_share) < 1e-12, 0, share - previous_share) AS share_change
FROM compared
SEMI JOIN weighted USING (listener_id, grain, period_start)
