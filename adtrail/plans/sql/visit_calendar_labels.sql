-- Day, weekday, week-of-month and month labels per visit.
SELECT visitor_id, visit_date,
       strftime(visit_date, '%Y-%m-%d') AS visit_day,
       rpad(lower(strftime(visit_date, '%A')), 9, ' ') AS day_of_week,
       CAST((day(visit_date) - 1) // 7 + 1 AS VARCHAR) AS number_of_week,
       rpad(strftime(visit_date, '%B'), 9, ' ') AS month_name
FROM sessions
