SELECT date_trunc('month', created_at + INTERVAL 3 HOUR)::DATE AS month, user_type_external,
       count(DISTINCT user_id_external) AS askers
FROM cms_question
GROUP BY ALL
