-- uses: enriched_plays
-- The timed plays, each with its place in its listener's play order and its session.
WITH ordered AS (
    SELECT *, row_number() OVER play_order AS place,
        lag(played_at) OVER play_order AS prev_played_at
    FROM enriched_plays
    WHERE played_at IS NOT NULL
    WINDOW play_order AS (
        PARTITION BY listener_id ORDER BY played_at, track_id NULLS FIRST, played_at_text
    )
), flagged AS (
    SELECT *,
        coalesce(
            date_trunc('minute', played_at) - date_trunc('minute', prev_played_at)
                > INTERVAL 30 MINUTE,
            true
        )::INT AS is_new_session
    FROM ordered
)
SELECT *, (sum(is_new_session) OVER (PARTITION BY listener_id ORDER BY place))::BIGINT AS session_id
FROM flagged
