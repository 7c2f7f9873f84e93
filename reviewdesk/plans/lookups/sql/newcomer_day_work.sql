-- uses: dated_statuses newcomer_days
SELECT * EXCLUDE (day, own_answer)
FROM dated_statuses SEMI JOIN newcomer_days USING (assignee, day)
