WITH pointers (table_name, column_name, used, known) AS (
    VALUES
    ('cms_question_status', 'question_uuid',
     ARRAY(SELECT question_uuid FROM cms_question_status), ARRAY(SELECT uuid FROM cms_question)),
    ('cms_question_status', 'assignee',
     ARRAY(SELECT assignee FROM cms_question_status), ARRAY(SELECT name FROM cms_user)),
    ('cms_question_assessor_status', 'question_uuid',
     ARRAY(SELECT question_uuid FROM cms_question_assessor_status),
     ARRAY(SELECT uuid FROM cms_question)),
    ('cms_question_assessor_status', 'author_uuid',
     ARRAY(SELECT author_uuid FROM cms_question_assessor_status), ARRAY(SELECT uuid FROM cms_user)),
    ('cms_job_duplicate', 'query_question_uuid',
     ARRAY(SELECT query_question_uuid FROM cms_job_duplicate),
     ARRAY(SELECT uuid FROM cms_question)),
    ('cms_job_duplicate', 'document_question_uuid',
     ARRAY(SELECT document_question_uuid FROM cms_job_duplicate),
     ARRAY(SELECT uuid FROM cms_question)),
    ('cms_feedback', 'cms_question_uuid',
     ARRAY(SELECT cms_question_uuid FROM cms_feedback), ARRAY(SELECT uuid FROM cms_question)),
    ('cms_feedback', 'attempt_uuid',
     ARRAY(SELECT attempt_uuid FROM cms_feedback), ARRAY(SELECT attempt_uuid FROM cms_question))),
orphans AS (
    FROM (SELECT table_name, column_name, unnest(used) AS value FROM pointers)
    ANTI JOIN (SELECT table_name, column_name, unnest(known) AS value FROM pointers)
    USING (table_name, column_name, value))
SELECT table_name, column_name, row_count, null_rows,
       count(value) AS orphan_rows, count(DISTINCT value) AS orphan_values
FROM (
    SELECT table_name, column_name, len(used) AS row_count,
           len(used) - list_count(used) AS null_rows
    FROM pointers)
LEFT JOIN orphans USING (table_name, column_name)
GROUP BY ALL
