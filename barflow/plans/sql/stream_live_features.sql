-- uses: live_features
SELECT * FROM live_features
