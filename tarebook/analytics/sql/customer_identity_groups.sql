WITH pairs AS (
    SELECT customer_no AS member, lower(trim(customer_name, ' ')) AS link
    FROM shipments
    WHERE customer_no <> '' AND trim(customer_name, ' ') <> ''
)
SELECT member AS customer_no, group_id, members AS group_numbers, links AS group_names
FROM {{operators/linked_groups}}
