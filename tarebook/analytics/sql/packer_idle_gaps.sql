WITH departures AS {{operators/departures}},
gaps AS (
    SELECT plant, packerid AS packer_id,
           lag(weighout_datetime) OVER (PARTITION BY plant, packerid ORDER BY weighout_datetime)
               AS idle_from,
           weighout_datetime AS idle_to,
           date_sub('second', idle_from, idle_to) AS idle_seconds
    FROM departures
    WHERE plant IS NOT NULL AND packerid IS NOT NULL
    QUALIFY idle_seconds > 7200
)
SELECT gaps.*, count(weighout_datetime) AS plant_departures
FROM gaps
LEFT JOIN departures
    ON departures.plant = gaps.plant
   AND weighout_datetime > idle_from AND weighout_datetime < idle_to
GROUP BY ALL
