SELECT *, 'stored' AS origin FROM shipments WHERE coalesce(planning_date, '') < '20240226'
UNION ALL
SELECT *, 'feed' FROM {{sources/fetched_shipments}} WHERE planning_date >= '20240226'
