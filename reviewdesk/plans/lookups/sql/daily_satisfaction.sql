-- uses: dated_feedback
SELECT day, count(score) AS ratings, 100 * avg((score = 1)::INTEGER) AS percent_positive
FROM dated_feedback
GROUP BY day
HAVING ratings > 0
