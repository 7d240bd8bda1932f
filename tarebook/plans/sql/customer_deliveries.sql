SELECT * FROM {{plans/order_report_rows}} WHERE plant IN ('2000', '1000')
