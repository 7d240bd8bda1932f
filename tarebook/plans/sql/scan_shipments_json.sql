SELECT * FROM {{ingest/feed_ingest}}
