-- uses: review_quota
SELECT day, count(*) AS staff,
       sum(total_solved)::BIGINT AS total_solved,
       sum(need_check)::BIGINT AS adaptive_quota,
       sum(flat)::BIGINT AS flat_quota,
       sum(greatest(need_check - assessed, 0))::BIGINT AS adaptive_owed,
       sum(greatest(flat - assessed, 0))::BIGINT AS flat_owed
FROM (
    SELECT *, (2 * total_solved + 4) // 5 AS flat
    FROM review_quota
    WHERE cohort = 'regular'
    QUALIFY row_number() OVER (PARTITION BY assignee, day ORDER BY need_check DESC) = 1)
GROUP BY day
