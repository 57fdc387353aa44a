-- Visits with a known medium other than exactly 'organic'.
SELECT visitor_id, visit_date, source, medium, campaign
FROM sessions
WHERE medium <> 'organic'
