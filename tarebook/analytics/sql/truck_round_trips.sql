WITH visits AS (
    SELECT DISTINCT truck_number, plant, weighin_datetime, weighout_datetime
    FROM {{operators/sound_shipments}}
    WHERE truck_number <> '' AND plant IS NOT NULL AND weighout_datetime >= weighin_datetime
)
SELECT truck_number, row_number() OVER chain AS visit_no,
       plant, weighin_datetime, weighout_datetime,
       lag(plant) OVER chain AS previous_plant,
       date_sub('second', lag(weighout_datetime) OVER chain, weighin_datetime) AS away_seconds
FROM visits
WINDOW chain AS (PARTITION BY truck_number ORDER BY weighin_datetime, weighout_datetime, plant)
