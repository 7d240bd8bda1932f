SELECT response_id, request_date, strftime(fetched_at - INTERVAL 8 DAY, '%Y%m%d') AS cutoff
FROM feed_responses
