SELECT uuid, (1000 - 7 * correctness_score - 3 * design_score) / 10 AS mistake
FROM cms_question
WHERE mistake IS NOT NULL
