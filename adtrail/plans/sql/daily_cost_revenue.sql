-- Spend per day beside purchase revenue credited to that day's paid clicks.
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
), credited AS (
    SELECT v.visitor_id, v.visit_date, v.utm_source, v.utm_medium, v.utm_campaign,
           l.lead_id, l.created_at, l.amount,
           date_sub('day', v.visit_date, l.created_at) AS days
    FROM lpv v
    JOIN leads l ON v.visitor_id = l.visitor_id AND l.created_at >= v.visit_date
    WHERE l.status_id = 142
), cost AS (
    SELECT campaign_date AS day, CAST(sum(daily_spent) AS BIGINT) AS cost
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY campaign_date
), rev AS (
    SELECT CAST(visit_date AS DATE) AS day, count(*) AS purchases,
           CAST(sum(amount) AS BIGINT) AS revenue
    FROM credited GROUP BY 1
)
SELECT coalesce(c.day, r.day) AS day, c.cost, coalesce(r.purchases, 0) AS purchases, r.revenue
FROM cost c FULL OUTER JOIN rev r ON c.day IS NOT DISTINCT FROM r.day
