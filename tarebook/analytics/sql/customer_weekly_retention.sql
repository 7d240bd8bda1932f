WITH weeks AS (
    SELECT DISTINCT customer_no, date_trunc('week', departure_date)::DATE AS week
    FROM {{operators/departures}}
    WHERE customer_no <> ''
), members AS (
    SELECT customer_no, min(week) AS cohort_week,
           count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY customer_no
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM weeks
JOIN members USING (customer_no)
GROUP BY cohort_week, week, cohort_size
