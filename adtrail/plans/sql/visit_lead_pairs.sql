-- Every visit joined to every later lead of its visitor.
SELECT s.visitor_id, s.visit_date, s.source, s.medium, s.campaign,
       l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id
FROM sessions s
LEFT JOIN leads l ON s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at
