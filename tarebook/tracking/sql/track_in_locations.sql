SELECT a.*, location_id, location_kind, customer_no
FROM {{tracking/track}} AS a
JOIN {{tracking/usable_locations}} AS b
    ON a.latitude BETWEEN b.latitude - radius_m / 1e5 AND b.latitude + radius_m / 1e5
WHERE {{tracking/distance_km}} * 1000 <= radius_m
