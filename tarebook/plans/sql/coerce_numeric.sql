SELECT response_id, json_key, try_cast(text AS DECIMAL(18,3)) AS quantity
FROM {{sources/feed_entries}}
JOIN {{quality/feed_response_check}} USING (response_id)
WHERE verdict = 'accepted'
  AND text IS NOT NULL
  AND json_key IN ('shp_planned_qty', 'shp_weighin', 'shp_weighout', 'shp_net_weight')
