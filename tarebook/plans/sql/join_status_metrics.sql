SELECT material,
       any_value(qty) AS qty,
       max(trucks) FILTER (cohort = 'waiting') AS trucks_awaiting_weigh_in,
       max(trucks) FILTER (cohort = 'inside') AS trucks_inside,
       max(trucks) FILTER (cohort = 'departed') AS trucks_departed
FROM {{plans/count_trucks_by_material}}
LEFT JOIN {{plans/sum_waiting_qty}} USING (material)
GROUP BY material
