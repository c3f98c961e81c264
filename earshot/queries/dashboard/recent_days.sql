-- uses: daily_listening
SELECT listener_id,
    row_number() OVER (PARTITION BY listener_id ORDER BY play_date DESC)::INT AS rank,
    * EXCLUDE (listener_id)
FROM daily_listening
WHERE play_date IS NOT NULL
QUALIFY rank <= 90
