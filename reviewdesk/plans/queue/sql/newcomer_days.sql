-- uses: methodist_days
SELECT * FROM methodist_days WHERE num <= 3
