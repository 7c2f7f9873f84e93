-- uses: newcomer_days
SELECT * FROM newcomer_days
