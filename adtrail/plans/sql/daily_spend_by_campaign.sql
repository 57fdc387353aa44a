-- Spend per export, campaign day and UTM triple.
SELECT 'vk' AS platform, campaign_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) AS total_cost, count(*) AS entries
FROM vk_ads GROUP BY campaign_date, utm_source, utm_medium, utm_campaign
UNION ALL
SELECT 'yandex', campaign_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT), count(*)
FROM ya_ads GROUP BY campaign_date, utm_source, utm_medium, utm_campaign
