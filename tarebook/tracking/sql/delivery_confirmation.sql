WITH loads AS (
    SELECT DISTINCT shipment_no, truck_number, customer_no, weighout_datetime
    FROM {{operators/departures}}
    WHERE shipment_no <> '' AND truck_number <> '' AND customer_no <> ''
), trips AS (
    SELECT loads.*,
           min({time: track.recorded_at, site: location_id}) FILTER (location_id IS NOT NULL)
               AS arrival
    FROM loads
    JOIN {{tracking/track}} AS track USING (truck_number)
    LEFT JOIN {{tracking/track_in_locations}} AS seen USING (point_id, customer_no)
    WHERE track.recorded_at > weighout_datetime
      AND track.recorded_at <= weighout_datetime + INTERVAL 12 HOUR
    GROUP BY ALL
)
SELECT loads.*,
       CASE WHEN trips.shipment_no IS NULL THEN 'no_track'
            WHEN arrival IS NOT NULL THEN 'confirmed'
            WHEN customer_no IN (SELECT customer_no FROM {{tracking/usable_locations}})
                THEN 'not_seen'
            ELSE 'no_site' END AS outcome,
       arrival.time AS arrived_at,
       arrival.site AS location_id
FROM loads
LEFT JOIN trips USING (shipment_no, truck_number, customer_no, weighout_datetime)
