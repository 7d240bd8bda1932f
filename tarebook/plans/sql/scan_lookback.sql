SELECT * FROM shipments WHERE planning_date >= '20240226'
