-- Visits, distinct visitors and campaigns per visit day, source and medium.
SELECT CAST(visit_date AS DATE) AS visit_day, source, medium, count(*) AS visits,
       count(DISTINCT visitor_id) AS visitors, count(DISTINCT campaign) AS campaigns,
       coalesce(medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social'), false) AS paid
FROM sessions GROUP BY 1, 2, 3
