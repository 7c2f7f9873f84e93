SELECT uuid, correctness_score, design_score
FROM cms_question
WHERE list_count([correctness_score, design_score]) = 1
