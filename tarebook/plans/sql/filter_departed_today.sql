SELECT * FROM {{operators/recent_shipments}} WHERE day(weighout_datetime) = 5
