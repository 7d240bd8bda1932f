SELECT * FROM {{plans/sum_bagged_by_customer}} WHERE plant IN ('2000', '1000') AND qty <> floor(qty)
