-- uses: dated_statuses
SELECT DISTINCT assignee, day, dense_rank() OVER (PARTITION BY assignee ORDER BY day) AS num
FROM dated_statuses s
WHERE assignee_role = 'methodist'
  AND EXISTS (
        FROM cms_user u
        WHERE u.name = s.assignee AND u.role = s.assignee_role
          AND u.created_at <= s.created_at
          AND s.created_at <= coalesce(u.deleted_at, TIMESTAMP '2031-12-31'))
