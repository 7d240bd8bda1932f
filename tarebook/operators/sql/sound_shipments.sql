SELECT * EXCLUDE (malformed_steps) FROM {{operators/timed_shipments}} WHERE malformed_steps = ''
