-- uses: daily_figures
SELECT * EXCLUDE (calendar, listener_id, first_hour, last_hour)
FROM daily_figures
WHERE calendar = 'pooled'
