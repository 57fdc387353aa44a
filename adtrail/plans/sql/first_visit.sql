-- Each visitor's earliest visit; null time ranks last, ties by smaller labels.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date ASC NULLS LAST, source ASC NULLS FIRST,
                 medium ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
    FROM sessions
)
SELECT visitor_id, visit_date AS first_visit_date, source, medium, campaign
FROM ranked WHERE rn = 1
