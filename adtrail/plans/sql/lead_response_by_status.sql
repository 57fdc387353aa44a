-- Per pipeline status: leads credited to the last paid click and whole days from that click.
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
    SELECT visitor_id, visit_date FROM ranked WHERE rn = 1
), credited AS (
    SELECT l.lead_id, l.status_id, date_sub('day', v.visit_date, l.created_at) AS days
    FROM lpv v
    JOIN leads l ON v.visitor_id = l.visitor_id AND l.created_at >= v.visit_date
), grouped AS (
    SELECT status_id, count(*) AS leads, count(DISTINCT lead_id) AS distinct_leads,
           CAST(sum(days) AS HUGEINT) AS s, count(days) AS c,
           CAST(quantile_disc(days, 0.5) AS BIGINT) AS median_days,
           CAST(quantile_disc(days, 0.9) AS BIGINT) AS days_p90,
           max(days) AS max_days
    FROM credited GROUP BY status_id
)
SELECT status_id, leads, distinct_leads,
       CASE WHEN c <> 0 THEN CAST(sign(s) * ((2 * abs(s * 100) + c) // (2 * c)) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(38,2)) END AS avg_days,
       median_days, days_p90, max_days
FROM grouped
ORDER BY status_id NULLS LAST
