-- Leads closed as a successful sale, by exact closing reason.
SELECT visitor_id, lead_id, created_at, amount, closing_reason, status_id
FROM leads
WHERE closing_reason = 'Успешная продажа'
