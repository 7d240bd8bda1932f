SELECT * FROM {{operators/newest_changes}} WHERE NOT deleted
