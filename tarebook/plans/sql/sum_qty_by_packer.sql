SELECT plant, packerid AS packer_id, coalesce(sum(planned_qty), 0)::DECIMAL(28,3) AS qty
FROM {{plans/filter_departed_today}}
WHERE plant IS NOT NULL AND packerid IS NOT NULL
GROUP BY ALL
