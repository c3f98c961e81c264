-- uses: artist_stats, track_stats, daily_listening, listening_sessions
SELECT listener_id, mart, count(*) AS row_count, sum(total_plays)::BIGINT AS plays,
    sum(total_minutes) AS minutes
FROM (
    SELECT listener_id, 'artist_stats' AS mart, total_plays, total_minutes FROM artist_stats
    UNION ALL
    SELECT listener_id, 'track_stats', play_count, NULL FROM track_stats
    UNION ALL
    SELECT listener_id, 'daily_listening', tracks_played, total_minutes FROM daily_listening
    UNION ALL
    SELECT listener_id, 'listening_sessions', tracks_played, total_minutes FROM listening_sessions
)
GROUP BY listener_id, mart
