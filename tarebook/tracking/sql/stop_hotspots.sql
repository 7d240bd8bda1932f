WITH RECURSIVE halts AS (
    SELECT truck_number,
           [floor(latitude * 512)::INT, floor(longitude * 512)::INT] AS cell,
           point_id IN (SELECT point_id FROM {{tracking/track_in_locations}}) AS is_saved
    FROM {{tracking/track}}
    WHERE speed_kmh < 3
), dense AS (SELECT cell FROM halts GROUP BY cell HAVING count(*) >= 5),
reach(cell, origin) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT dense.cell, origin
    FROM reach
    JOIN dense ON abs(dense.cell[1] - reach.cell[1]) <= 1
              AND abs(dense.cell[2] - reach.cell[2]) <= 1
)
SELECT name[1] AS cell_y, name[2] AS cell_x, count(DISTINCT cell) AS cells, count(*) AS halts,
       count(DISTINCT truck_number) AS trucks, bool_or(is_saved) AS is_saved
FROM halts
JOIN (SELECT cell, min(origin) AS name FROM reach GROUP BY cell) USING (cell)
GROUP BY name
