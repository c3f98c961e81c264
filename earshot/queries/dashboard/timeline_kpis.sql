-- uses: recent_days
SELECT listener_id, round_even(round(avg(total_minutes), 9), 0)::BIGINT AS avg_daily_minutes,
    round_even(avg(tracks_played), 0)::BIGINT AS avg_tracks_per_day,
    round_even(avg(unique_artists), 0)::BIGINT AS avg_artists_per_day, count(*) AS days_tracked
FROM recent_days
GROUP BY listener_id
