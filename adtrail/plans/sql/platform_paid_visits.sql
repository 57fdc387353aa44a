-- Paid visits whose source is exactly vk or yandex.
SELECT visitor_id, visit_date, source AS utm_source, medium AS utm_medium,
       campaign AS utm_campaign
FROM sessions
WHERE medium IN ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social') AND source IN ('vk', 'yandex')
