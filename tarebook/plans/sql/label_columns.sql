SELECT material AS "Material",
       qty AS "Qty",
       trucks_awaiting_weigh_in AS "Trucks Awaiting Weigh In",
       trucks_inside AS "Trucks Inside",
       trucks_departed AS "Trucks Departed"
FROM {{plans/blank_zeros}}
