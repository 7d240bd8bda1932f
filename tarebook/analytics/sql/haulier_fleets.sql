WITH pairs AS (
    SELECT truck_number AS member, nullif(driver_code, '') AS link
    FROM shipments
    WHERE truck_number <> ''
)
SELECT member AS truck_number, group_id AS fleet_id, members AS fleet_trucks,
       links AS fleet_drivers, n AS fleet_shipments
FROM {{operators/linked_groups}}
