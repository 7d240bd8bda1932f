SELECT * FROM {{operators/sound_shipments}} WHERE planning_date >= '20240226'
