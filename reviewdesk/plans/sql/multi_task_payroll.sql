-- uses: note_search filled_sheet_reconciliation
WITH answers AS (
    SELECT assignee, created_at,
           (SELECT max(tasks) FROM filled_sheet_reconciliation
            WHERE answered_at = a.created_at AND verdict = 'ok') AS tasks,
           EXISTS (FROM filled_sheet_reconciliation
                   WHERE answered_at = a.created_at AND verdict = 'disputed') AS in_dispute,
           (SELECT cents_per_task FROM pay_rate r
            WHERE r.assignee = a.assignee AND valid_from <= a.created_at
              AND cents_per_task IS NOT NULL
            ORDER BY valid_from DESC, cents_per_task DESC LIMIT 1) AS rate
    FROM note_search a
    WHERE assignee IS NOT NULL
), extras AS (
    SELECT *, greatest(tasks - 1, 0)::BIGINT AS extra FROM answers
)
SELECT assignee, date_trunc('month', created_at + INTERVAL 3 HOUR)::DATE AS month,
       count(*) AS answers,
       count(tasks) AS counted,
       count(*) FILTER (in_dispute) AS disputed,
       count(*) FILTER (tasks IS NULL AND NOT in_dispute) AS unfilled,
       sum(extra)::BIGINT AS extra_tasks,
       sum(if(rate IS NULL, extra, 0))::BIGINT AS unrated_tasks,
       coalesce(sum(extra * rate), 0)::BIGINT AS pay_cents
FROM extras
GROUP BY 1, 2
