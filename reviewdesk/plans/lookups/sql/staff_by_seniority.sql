SELECT * EXCLUDE (deleted_at) FROM cms_user WHERE deleted_at IS NULL ORDER BY role, created_at, uuid
