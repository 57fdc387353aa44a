-- Paying flag, zero-blanked revenue and purchase flag per lead row.
SELECT lead_id, visitor_id, amount,
       CAST(CASE WHEN amount <> 0 THEN 1 END AS INTEGER) AS paying,
       CASE WHEN amount <> 0 THEN amount END AS revenue,
       status_id = 142 AS purchase
FROM leads
