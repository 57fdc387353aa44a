-- First visit with every later won lead and the whole days between them.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date ASC NULLS LAST, source ASC NULLS FIRST,
                 medium ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
    FROM sessions
), fv AS (
    SELECT visitor_id, visit_date AS first_visit_date, source, medium, campaign
    FROM ranked WHERE rn = 1
), won AS (
    SELECT f.visitor_id, f.first_visit_date, f.source, f.medium, f.campaign, l.lead_id,
           l.created_at AS lead_date, l.amount,
           date_sub('day', f.first_visit_date, l.created_at) AS days
    FROM fv f
    JOIN leads l ON f.visitor_id = l.visitor_id AND l.created_at >= f.first_visit_date
    WHERE l.closing_reason = 'Успешная продажа'
)
SELECT * FROM won
