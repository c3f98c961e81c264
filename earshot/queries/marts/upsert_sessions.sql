-- uses: listening_sessions
SELECT * FROM listening_sessions
