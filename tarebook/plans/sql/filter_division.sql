SELECT * FROM shipments WHERE division IN ('01', '02')
