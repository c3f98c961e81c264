-- uses: staged_features
SELECT * FROM staged_features
