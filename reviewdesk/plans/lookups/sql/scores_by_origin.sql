SELECT date_trunc('month', created_at + INTERVAL 3 HOUR)::DATE AS month,
       avg(correctness_score) FILTER (import_type = 'with-answer') AS imported,
       avg(correctness_score) FILTER (import_type IS DISTINCT FROM 'with-answer') AS written
FROM cms_question
GROUP BY month
