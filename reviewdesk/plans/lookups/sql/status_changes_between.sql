-- uses: dated_statuses
SELECT * EXCLUDE (day, own_answer)
FROM dated_statuses
WHERE day BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
