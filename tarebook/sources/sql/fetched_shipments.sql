SELECT * EXCLUDE (response_id, record_no) FROM {{ingest/feed_ingest}}
