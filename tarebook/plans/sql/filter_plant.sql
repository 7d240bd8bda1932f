SELECT * FROM shipments WHERE plant IN ('2000', '1000')
