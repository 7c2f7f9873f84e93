-- uses: review_queue
SELECT * FROM review_queue
