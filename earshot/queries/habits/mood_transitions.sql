-- uses: plays_in_sessions
WITH counted AS (
    SELECT a.listener_id, a.mood AS from_mood, b.mood AS to_mood, count(*) AS transitions
    FROM plays_in_sessions AS a
    JOIN plays_in_sessions AS b
        ON b.listener_id = a.listener_id AND b.session_id = a.session_id AND b.place = a.place + 1
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY listener_id, from_mood) AS probability
FROM counted
