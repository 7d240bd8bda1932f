WITH items AS (
    SELECT DISTINCT customer_no, date_trunc('week', planning_datetime) AS week, material_no
    FROM {{operators/sound_shipments}}
    WHERE customer_no <> '' AND material_no <> '' AND planning_datetime IS NOT NULL
), counted AS (SELECT *, count(*) OVER (PARTITION BY material_no) AS holding FROM items)
SELECT a.material_no AS material_a, b.material_no AS material_b,
       count(*) AS baskets,
       count(*) / a.holding AS confidence,
       confidence * (SELECT count(DISTINCT (customer_no, week)) FROM items) / b.holding AS lift
FROM counted AS a
JOIN counted AS b USING (customer_no, week)
WHERE a.material_no <> b.material_no
GROUP BY a.material_no, b.material_no, a.holding, b.holding
HAVING count(*) >= 3
