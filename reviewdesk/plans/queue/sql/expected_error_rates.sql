-- uses: sample_fraction
SELECT * EXCLUDE (fraction) FROM sample_fraction
