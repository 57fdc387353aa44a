-- Whole days between a visitor's consecutive distinct paid-visit instants, per medium of the later one.
WITH points AS (
    SELECT DISTINCT visitor_id, visit_date, medium AS utm_medium
    FROM sessions
    WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
      AND visitor_id IS NOT NULL AND visit_date IS NOT NULL
), instants AS (
    SELECT DISTINCT visitor_id, visit_date FROM points
), steps AS (
    SELECT visitor_id, visit_date,
           lag(visit_date) OVER (PARTITION BY visitor_id ORDER BY visit_date) AS previous
    FROM instants
), gaps AS (
    SELECT p.utm_medium, date_sub('day', s.previous, p.visit_date) AS days
    FROM points p JOIN steps s ON p.visitor_id = s.visitor_id AND p.visit_date = s.visit_date
    WHERE s.previous IS NOT NULL
), grouped AS (
    SELECT utm_medium, count(*) AS gaps, CAST(sum(days) AS HUGEINT) AS s,
           CAST(quantile_disc(days, 0.5) AS BIGINT) AS median_days,
           CAST(quantile_disc(days, 0.9) AS BIGINT) AS days_p90, max(days) AS max_days
    FROM gaps GROUP BY utm_medium
)
SELECT utm_medium, gaps,
       CAST(sign(s) * ((2 * abs(s * 100) + gaps) // (2 * gaps)) AS DECIMAL(38,0))
       * CAST(0.01 AS DECIMAL(38,2)) AS avg_days,
       median_days, days_p90, max_days
FROM grouped
ORDER BY utm_medium NULLS LAST
