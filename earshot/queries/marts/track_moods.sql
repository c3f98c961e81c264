-- uses: staged_features
SELECT *,
    CASE
        WHEN energy IS NULL THEN 'neutral'
        WHEN valence >= 0.6 THEN if(energy >= 0.6, 'happy', 'peaceful')
        WHEN valence < 0.4 THEN if(energy >= 0.6, 'angry', if(energy < 0.4, 'sad', 'neutral'))
        ELSE 'neutral'
    END AS mood
FROM staged_features
