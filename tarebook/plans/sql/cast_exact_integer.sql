SELECT *, if(qty = floor(qty), qty::BIGINT, NULL) AS qty_bagged
FROM {{plans/sum_bagged_by_customer}}
