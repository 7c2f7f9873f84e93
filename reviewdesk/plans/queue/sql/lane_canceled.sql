-- uses: queue_entries
SELECT * EXCLUDE (lane) FROM queue_entries WHERE lane = 'canceled'
