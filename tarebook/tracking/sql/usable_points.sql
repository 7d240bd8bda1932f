SELECT DISTINCT *
FROM gps_points
WHERE truck_number IS NOT NULL AND recorded_at IS NOT NULL
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
