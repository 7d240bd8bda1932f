SELECT *
FROM (
    SELECT shipment_no, plant, unnest(if(malformed_steps <> '', ['malformed_time'], [
        if(planning_datetime IS NULL, 'no_planning', NULL),
        if(weighout_datetime IS NOT NULL AND weighin_datetime IS NULL, 'out_without_in', NULL),
        if(planning_datetime > weighin_datetime, 'in_before_planning', NULL),
        if(weighin_datetime > weighout_datetime, 'out_before_in', NULL),
        if(weighout_datetime IS NOT NULL AND net_weight IS NULL, 'net_missing', NULL),
        if(weighin::DECIMAL(28,3) + net_weight <> weighout, 'net_mismatch', NULL),
        if(least(planned_qty, net_weight) <= 0, 'not_positive', NULL)])) AS rule_name
    FROM {{operators/timed_shipments}}
)
WHERE rule_name IS NOT NULL
