WITH scope AS (SELECT unnest(['2000', '1000']) AS plant)
SELECT * FROM {{plans/status_in_scope}}
