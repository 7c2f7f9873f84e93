-- uses: methodist_days
SELECT * FROM methodist_days
