-- uses: daily_figures
SELECT * EXCLUDE (calendar, listeners) FROM daily_figures WHERE calendar = 'local'
