SELECT shipment_no, planning_datetime, weighin_datetime, weighout_datetime
FROM {{operators/timed_shipments}}
