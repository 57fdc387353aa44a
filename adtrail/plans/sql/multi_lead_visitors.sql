-- Visitors with two or more leads at or after their latest paid visit.
WITH paid AS (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
           campaign AS utm_campaign
    FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, utm_source DESC NULLS LAST,
                 utm_medium DESC NULLS LAST, utm_campaign DESC NULLS LAST) AS rn
    FROM paid
), lpv AS (
    SELECT visitor_id, visit_date, utm_source, utm_medium, utm_campaign
    FROM ranked WHERE rn = 1
)
SELECT v.visitor_id, v.visit_date, count(*) AS qualifying_leads,
       count(DISTINCT l.lead_id) AS distinct_leads,
       count(CASE WHEN l.status_id = 142 THEN 1 END) AS purchases
FROM lpv v
JOIN leads l ON v.visitor_id = l.visitor_id AND l.created_at >= v.visit_date
GROUP BY v.visitor_id, v.visit_date
HAVING count(*) >= 2
