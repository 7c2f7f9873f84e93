-- uses: user_history_all
SELECT * EXCLUDE (user_id_external, question_num)
FROM user_history_all
WHERE user_id_external = '1000000007'
ORDER BY question_num
