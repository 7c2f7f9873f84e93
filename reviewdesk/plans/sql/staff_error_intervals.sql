-- uses: dated_statuses
SELECT * EXCLUDE (z2n, reach),
       CASE WHEN pow(share - team_share, 2) <= z2n * team_share * (1 - team_share) THEN 'unclear'
            WHEN share > team_share THEN 'worse'
            ELSE 'better' END AS standing
FROM (
    SELECT s.assignee, date_trunc('month', day)::DATE AS month,
           count(DISTINCT uuid) AS scored,
           count(DISTINCT uuid) FILTER (correctness_score < 100) AS marked_down,
           marked_down / scored AS share,
           1.96 * 1.96 / scored AS z2n,
           sqrt(z2n * share * (1 - share) + z2n * z2n / 4) AS reach,
           (share + z2n / 2 - reach) / (1 + z2n) AS low,
           (share + z2n / 2 + reach) / (1 + z2n) AS high,
           sum(marked_down) OVER (PARTITION BY month) / sum(scored) OVER (PARTITION BY month)
               AS team_share
    FROM dated_statuses s JOIN cms_question ON uuid = question_uuid
    WHERE own_answer AND assignee_role IN ('methodist', 'operator')
      AND s.assignee IS NOT NULL AND day IS NOT NULL AND correctness_score IS NOT NULL
    GROUP BY 1, 2)
