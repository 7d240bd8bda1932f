-- The group of each member in `pairs(member, link)`, which the including statement defines.
WITH RECURSIVE ties AS (SELECT DISTINCT member, link FROM pairs),
reach(member, origin) AS (
    SELECT member, member FROM ties
    UNION
    SELECT there.member, origin
    FROM reach
    JOIN ties AS here USING (member)
    JOIN ties AS there ON there.link = here.link
    WHERE origin < there.member
), labels AS (SELECT member, min(origin) AS group_id FROM reach GROUP BY member)
SELECT *
FROM labels
JOIN (
    SELECT group_id, count(DISTINCT member) AS members, count(DISTINCT link) AS links, count(*) AS n
    FROM labels JOIN pairs USING (member)
    GROUP BY group_id
) USING (group_id)
