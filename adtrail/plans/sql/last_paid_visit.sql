-- Each visitor's latest paid visit; null time ranks latest, ties by larger labels.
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
SELECT * FROM lpv
