-- uses: plays_in_sessions
WITH moves AS (
    SELECT a.artist_id, b.artist_id AS next_artist_id, count(DISTINCT a.listener_id) AS listeners,
        count(*) AS moves
    FROM plays_in_sessions AS a
    JOIN plays_in_sessions AS b
        ON b.listener_id = a.listener_id AND b.session_id = a.session_id AND b.place = a.place + 1
    WHERE a.artist_id <> b.artist_id
    GROUP BY ALL
)
SELECT artist_id,
    row_number() OVER (
        PARTITION BY artist_id ORDER BY listeners DESC, moves DESC, next_artist_id
    )::INT AS rank,
    next_artist_id, listeners, moves
FROM moves
QUALIFY rank <= 10
