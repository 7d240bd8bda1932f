SELECT material,
       if(qty = 0, '', rtrim(rtrim(qty::VARCHAR, '0'), '.')) AS qty,
       ltrim(trucks_awaiting_weigh_in::VARCHAR, '0') AS trucks_awaiting_weigh_in,
       ltrim(trucks_inside::VARCHAR, '0') AS trucks_inside,
       ltrim(trucks_departed::VARCHAR, '0') AS trucks_departed,
       is_total
FROM {{plans/status_consolidated}}
