SELECT shipment_no, weighout_datetime,
       day(departure_date) = 5 AS by_day,
       departure_date = DATE '2024-03-05' AS by_date
FROM {{operators/departures}}
