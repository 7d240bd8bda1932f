SELECT plant, material,
       coalesce(sum(planned_qty) FILTER (cohort = 'waiting'), 0)::DECIMAL(28,3) AS qty,
       count(*) FILTER (cohort = 'waiting') AS trucks_awaiting_weigh_in,
       count(*) FILTER (cohort = 'inside') AS trucks_inside,
       count(*) FILTER (cohort = 'departed') AS trucks_departed
FROM {{plans/cohort_members}}
WHERE plant IS NOT NULL
GROUP BY ALL
