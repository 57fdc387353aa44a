-- Won leads and amounts per medium by first visit and by latest paid visit.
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
), paid AS (
    SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
           campaign AS utm_campaign
    FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
), pranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, utm_source DESC NULLS LAST,
                 utm_medium DESC NULLS LAST, utm_campaign DESC NULLS LAST) AS rn
    FROM paid
), lpv AS (
    SELECT * FROM pranked WHERE rn = 1
), first_side AS (
    SELECT medium, count(*) AS n, CAST(sum(amount) AS BIGINT) AS amt FROM won GROUP BY medium
), last_side AS (
    SELECT v.utm_medium AS medium, count(*) AS n, CAST(sum(l.amount) AS BIGINT) AS amt
    FROM lpv v
    JOIN leads l ON v.visitor_id = l.visitor_id AND l.created_at >= v.visit_date
    WHERE l.closing_reason = 'Успешная продажа'
    GROUP BY v.utm_medium
)
SELECT coalesce(f.medium, l.medium) AS medium, coalesce(f.n, 0) AS first_leads,
       f.amt AS first_amount, coalesce(l.n, 0) AS last_leads, l.amt AS last_amount
FROM first_side f FULL OUTER JOIN last_side l ON f.medium IS NOT DISTINCT FROM l.medium
