SELECT uuid AS author_uuid, name AS assignee, role FROM cms_user
