SELECT name AS assignee, role AS assignee_role, created_at AS valid_from,
       ifnull(deleted_at, TIMESTAMP '2031-12-31') AS valid_to
FROM cms_user
