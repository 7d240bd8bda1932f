SELECT * FROM {{operators/recent_shipments}} WHERE day(weighin_datetime) = 5
