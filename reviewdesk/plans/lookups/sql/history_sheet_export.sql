-- uses: user_history
SELECT * FROM user_history
