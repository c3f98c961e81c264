-- uses: enriched_plays
SELECT listener_id, mood, count(*) AS plays,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS play_percent
FROM enriched_plays
GROUP BY listener_id, mood
