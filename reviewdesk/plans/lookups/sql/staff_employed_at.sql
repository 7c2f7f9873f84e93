-- uses: staff_tenures
SELECT * FROM staff_tenures WHERE valid_from <= '2022-03-07' AND valid_to >= '2022-03-07'
