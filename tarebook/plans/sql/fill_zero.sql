SELECT material,
       coalesce(qty, 0) AS qty,
       coalesce(trucks_awaiting_weigh_in, 0) AS trucks_awaiting_weigh_in,
       coalesce(trucks_inside, 0) AS trucks_inside,
       coalesce(trucks_departed, 0) AS trucks_departed
FROM {{plans/join_status_metrics}}
