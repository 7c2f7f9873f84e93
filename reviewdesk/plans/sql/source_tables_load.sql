WITH cells AS (
    SELECT 'cms_question' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM cms_question)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cms_question_status', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cms_question_status)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cms_user', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cms_user)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cms_question_assessor_status', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cms_question_assessor_status)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cms_job_duplicate', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cms_job_duplicate)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cms_feedback', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cms_feedback)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY table_name, column_name
