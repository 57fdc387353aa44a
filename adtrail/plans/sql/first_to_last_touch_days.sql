-- Per medium of the first visit: whole days from the first visit to the last paid click.
WITH first_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date ASC NULLS LAST, source ASC NULLS FIRST,
                 medium ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rn
    FROM sessions
), first_touch AS (
    SELECT visitor_id, visit_date AS first_visit_date, medium AS first_medium
    FROM first_ranked WHERE rn = 1 AND visit_date IS NOT NULL
), paid_ranked AS (
    SELECT visitor_id, visit_date, row_number() OVER (
        PARTITION BY visitor_id
        ORDER BY visit_date DESC NULLS FIRST, source DESC NULLS LAST,
                 medium DESC NULLS LAST, campaign DESC NULLS LAST) AS rn
    FROM sessions WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
), last_paid AS (
    SELECT visitor_id, visit_date FROM paid_ranked WHERE rn = 1 AND visit_date IS NOT NULL
), spans AS (
    SELECT f.first_medium, date_sub('day', f.first_visit_date, p.visit_date) AS days
    FROM first_touch f JOIN last_paid p ON f.visitor_id = p.visitor_id
), grouped AS (
    SELECT first_medium, count(*) AS visitors, CAST(sum(days) AS HUGEINT) AS s,
           CAST(quantile_disc(days, 0.5) AS BIGINT) AS median_days,
           CAST(quantile_disc(days, 0.9) AS BIGINT) AS days_p90, max(days) AS max_days
    FROM spans GROUP BY first_medium
)
SELECT first_medium, visitors,
       CAST(sign(s) * ((2 * abs(s * 100) + visitors) // (2 * visitors)) AS DECIMAL(38,0))
       * CAST(0.01 AS DECIMAL(38,2)) AS avg_days,
       median_days, days_p90, max_days
FROM grouped
ORDER BY first_medium NULLS LAST
