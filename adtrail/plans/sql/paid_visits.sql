-- Visits through one of the seven paid mediums, labels renamed to utm_*.
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign
FROM sessions
WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')
