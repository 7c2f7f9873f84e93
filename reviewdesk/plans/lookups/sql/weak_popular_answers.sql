SELECT uuid, assignee, popularity, correctness_score
FROM cms_question
WHERE correctness_score <= 69 AND popularity >= 1
