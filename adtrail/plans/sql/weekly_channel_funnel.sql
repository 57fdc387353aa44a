-- Funnel per month, week of month and medium over every visit-lead pair.
WITH pairs AS (
    SELECT s.visitor_id, s.visit_date, s.medium, l.lead_id, l.amount
    FROM sessions s
    LEFT JOIN leads l ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
    
), g AS (
    SELECT strftime(visit_date, '%Y-%m') AS month,
           CAST((day(visit_date) - 1) // 7 + 1 AS VARCHAR) AS number_of_week,
           medium AS utm_medium,
           count(DISTINCT visitor_id) AS visitors_count,
           count(DISTINCT lead_id) AS leads_count,
           count(CASE WHEN amount <> 0 THEN 1 END) AS customers_count,
           count(lead_id) AS pairs
    FROM pairs GROUP BY 1, 2, 3
)
SELECT month, number_of_week, utm_medium, visitors_count, leads_count, customers_count,
       CASE WHEN (visitors_count) <> 0 THEN CAST(sign(pairs) * sign(visitors_count) * ((2 * abs((pairs) * 10000) + abs(visitors_count)) // (2 * abs(visitors_count))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) END AS lcr,
       CASE WHEN (pairs) <> 0 THEN CAST(sign(customers_count) * sign(pairs) * ((2 * abs((customers_count) * 10000) + abs(pairs)) // (2 * abs(pairs))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) END AS lc
FROM g
