-- Totals, entries, campaigns and active days per export, source and medium.
SELECT platform, utm_source, utm_medium, CAST(sum(daily_spent) AS BIGINT) AS total_cost,
       count(*) AS entries, count(DISTINCT utm_campaign) AS campaigns,
       min(campaign_date) AS first_day, max(campaign_date) AS last_day
FROM (SELECT 'vk' AS platform, * FROM vk_ads UNION ALL SELECT 'yandex', * FROM ya_ads)
GROUP BY platform, utm_source, utm_medium
