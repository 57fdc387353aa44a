-- One spend total per campaign day and UTM triple across both exports.
SELECT campaign_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
GROUP BY campaign_date, utm_source, utm_medium, utm_campaign
