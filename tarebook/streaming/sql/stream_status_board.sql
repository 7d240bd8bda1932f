WITH shipments AS {{operators/current_versions}}
SELECT * FROM {{plans/status_details}}
