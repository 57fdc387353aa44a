-- Leads with the purchase status 142.
SELECT visitor_id, lead_id, created_at, amount, closing_reason, status_id
FROM leads
WHERE status_id = 142
