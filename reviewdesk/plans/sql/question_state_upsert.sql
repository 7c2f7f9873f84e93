-- uses: logged_states
SELECT * FROM logged_states
