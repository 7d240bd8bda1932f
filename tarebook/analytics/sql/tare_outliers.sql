WITH weighings AS (
    SELECT truck_number, shipment_no, plant, weighin
    FROM shipments
    WHERE truck_number <> '' AND weighin > 0
), usual AS (
    SELECT truck_number, count(*) AS readings,
           list_sort(list(weighin))[(count(*) + 1) // 2] AS usual_weighin
    FROM weighings
    GROUP BY truck_number
)
SELECT weighings.*, usual_weighin, (weighin - usual_weighin)::DECIMAL(18,3) AS deviation, readings
FROM weighings
JOIN usual USING (truck_number)
WHERE readings >= 5 AND abs(deviation) > 0.05 * usual_weighin::DECIMAL(28,3)
