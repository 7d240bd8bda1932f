SELECT field, if(field IN ('createdon', 'modifiedon'), field, 'shp_' || field) AS json_key
FROM unnest([
    'shipment_no', 'plant', 'division', 'distribution_channel', 'customer_no', 'customer_name',
    'material_no', 'material_description', 'truck_number', 'driver_code', 'driver_name',
    'packerid', 'dispatcher', 'planned_qty', 'weighin', 'weighout', 'net_weight',
    'planning_date', 'planning_time', 'weighin_date', 'weighin_time', 'weighout_date',
    'weighout_time', 'createdon', 'name', 'modifiedon']) AS fields(field)
