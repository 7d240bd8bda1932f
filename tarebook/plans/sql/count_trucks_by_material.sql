SELECT cohort, material, count(*) AS trucks FROM {{plans/cohort_members}} GROUP BY ALL
