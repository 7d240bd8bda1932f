WITH series AS (SELECT plant, unnest(['01', '02']) AS division FROM plants),
days AS (SELECT *, DATE '2024-01-01' + unnest(range(65))::INT AS day FROM series),
sums AS (
    SELECT plant, division, day,
           count(*) FILTER (departure_date = day) AS trucks,
           sum(delivered_qty) FILTER (departure_date = day) AS qty,
           sum(delivered_qty) FILTER (departure_date BETWEEN day - 6 AND day) AS qty_7_days,
           sum(delivered_qty) FILTER (departure_date BETWEEN date_trunc('month', day) AND day)
               AS qty_month_to_date,
           sum(delivered_qty) FILTER (departure_date = day - 7) AS qty_week_earlier
    FROM days
    LEFT JOIN {{operators/departures}} USING (plant, division)
    GROUP BY ALL
)
SELECT plant, division, day AS departure_date, trucks, coalesce(COLUMNS('^qty'), 0)::DECIMAL(28,3)
FROM sums
