WITH days AS (
    SELECT plant, weighin_datetime, weighout_datetime,
           unnest(range(weighin_datetime::DATE::TIMESTAMP, weighout_datetime, INTERVAL 1 DAY))
               AS day
    FROM {{operators/sound_shipments}}
    WHERE plant IS NOT NULL AND weighout_datetime > weighin_datetime
), pieces AS (
    SELECT plant, day::DATE AS yard_date,
           greatest(weighin_datetime, day) AS entered,
           least(weighout_datetime, day + INTERVAL 1 DAY) AS exited
    FROM days
), counts AS (
    SELECT plant, yard_date, instant, count(*) AS trucks
    FROM (SELECT DISTINCT plant, yard_date, entered AS instant FROM pieces)
    JOIN pieces USING (plant, yard_date)
    WHERE entered <= instant AND instant < exited
    GROUP BY ALL
), seconds AS (
    SELECT plant, yard_date, sum(date_sub('second', entered, exited))::BIGINT AS truck_seconds
    FROM pieces
    GROUP BY ALL
)
SELECT plant, yard_date, max(trucks) AS peak_trucks,
       first(instant ORDER BY trucks DESC, instant) AS peak_at, truck_seconds
FROM counts
JOIN seconds USING (plant, yard_date)
GROUP BY ALL
