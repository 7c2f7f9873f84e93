-- uses: first_closings
SELECT day, questions, len(waits) AS answered,
       waits[(len(waits) + 1) // 2] AS p50_seconds,
       waits[(9 * len(waits) + 9) // 10] AS p90_seconds,
       waits[-1] AS max_seconds, too_late
FROM (
    SELECT (asked_at + INTERVAL 3 HOUR)::DATE AS day, count(*) AS questions,
           list_sort(coalesce(list((epoch_us(answered_at) - epoch_us(asked_at)) // 1000000)
                                  FILTER (answered_at IS NOT NULL), [])) AS waits,
           count(*) FILTER (uuid IN (SELECT cms_question_uuid FROM cms_feedback
                                     WHERE score = 0 AND comment_group = 'Too late')) AS too_late
    FROM first_closings
    GROUP BY 1)
