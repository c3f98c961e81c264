-- uses: daily_figures
SELECT * EXCLUDE (calendar, listeners, first_hour, last_hour)
FROM daily_figures
WHERE calendar = 'utc'
