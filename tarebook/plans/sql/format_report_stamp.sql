SELECT response_id, strftime(fetched_at, 'Dispatch Status for %d-%m-%Y at %H:%M') AS report_title
FROM feed_responses
