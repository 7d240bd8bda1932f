-- DuckDB counts edits in bytes, so each pair is respelled with one byte per code point.
WITH names AS (
    SELECT customer_name AS name, count(*) AS n,
           trim(regexp_replace(lower(customer_name), ' +', ' ', 'g'), ' ') AS plain
    FROM shipments
    GROUP BY customer_name
    HAVING plain <> ''
), candidates AS (
    SELECT a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b,
           a.plain AS one, b.plain AS other
    FROM names AS a
    JOIN names AS b ON a.name < b.name
    WHERE abs(length(a.plain) - length(b.plain)) <= 2 AND levenshtein(a.plain, b.plain) <= 8
)
SELECT name_a, name_b,
       levenshtein(
           array_to_string([chr(instr(one || other, c)::INT) FOR c IN string_split(one, '')], ''),
           array_to_string([chr(instr(one || other, c)::INT) FOR c IN string_split(other, '')], '')
       )::INT AS edits,
       rows_a, rows_b
FROM candidates
WHERE edits <= 2
