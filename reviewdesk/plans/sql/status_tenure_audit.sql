SELECT assignee, finding, count(*) AS row_count,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM (
    SELECT assignee, s.created_at,
           CASE WHEN assignee IS NULL OR s.created_at IS NULL THEN 'incomplete'
                ELSE ['no_account', 'outside_tenure', 'other_role', 'ok'][max(
                    CASE WHEN u.uuid IS NULL THEN 1
                         WHEN (u.created_at <= s.created_at
                               AND s.created_at <= coalesce(deleted_at, TIMESTAMP '2031-12-31'))
                              IS NOT TRUE THEN 2
                         WHEN u.role = assignee_role THEN 4
                         ELSE 3 END)] END AS finding
    FROM (SELECT *, row_number() OVER () AS line FROM cms_question_status) s
    LEFT JOIN cms_user u ON u.name = s.assignee
    GROUP BY line, assignee, s.created_at)
GROUP BY assignee, finding
