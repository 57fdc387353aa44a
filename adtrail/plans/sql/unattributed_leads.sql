-- Leads that no visit of their visitor precedes, with the reason.
SELECT l.visitor_id, l.lead_id, l.created_at, l.amount, l.closing_reason, l.status_id,
       CASE WHEN l.visitor_id IS NULL
                 OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.visitor_id = l.visitor_id)
            THEN 'no_visitor' ELSE 'lead_before_visits' END AS reason
FROM leads l
WHERE NOT EXISTS (SELECT 1 FROM sessions s
                  WHERE s.visitor_id = l.visitor_id AND s.visit_date <= l.created_at)
