SELECT *
FROM saved_locations
WHERE radius_m > 0
  AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
