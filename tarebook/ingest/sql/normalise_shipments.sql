SELECT shipment_no, plant, planning_datetime, weighin_datetime, weighout_datetime, malformed_steps,
       if(malformed_steps = '', coalesce(planning_date >= '20240226', false), NULL) AS in_lookback,
       if(malformed_steps = '', weighin_datetime IS NULL, NULL) AS is_waiting,
       if(malformed_steps = '', coalesce(day(weighin_datetime) = 5, false), NULL) AS is_inside,
       if(malformed_steps = '', coalesce(day(weighout_datetime) = 5, false), NULL) AS is_departed
FROM {{operators/timed_shipments}}
