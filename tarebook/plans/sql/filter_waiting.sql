SELECT * FROM {{operators/recent_shipments}} WHERE weighin_datetime IS NULL
