-- Spend keys that no visitor's latest paid visit matches by day and triple.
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
), once AS (
    SELECT campaign_date, utm_source, utm_medium, utm_campaign,
           CAST(sum(daily_spent) AS BIGINT) AS total_cost
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY campaign_date, utm_source, utm_medium, utm_campaign
)
SELECT * FROM once o
WHERE NOT EXISTS (
    SELECT 1 FROM lpv v
    WHERE v.visit_date IS NOT NULL AND CAST(v.visit_date AS DATE) = o.campaign_date
      AND v.utm_source = o.utm_source AND v.utm_medium = o.utm_medium
      AND v.utm_campaign = o.utm_campaign)
