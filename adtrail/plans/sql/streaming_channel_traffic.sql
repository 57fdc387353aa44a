-- Visits and distinct visitors per visit day, source and medium over the whole visits table.
SELECT strftime(visit_date, '%Y-%m-%d') AS visit_date, source, medium, count(*) AS visits,
       count(DISTINCT visitor_id) AS visitors
FROM sessions GROUP BY 1, 2, 3
