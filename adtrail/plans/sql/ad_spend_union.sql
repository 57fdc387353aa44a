-- Each export's campaign-day totals concatenated without regrouping.
SELECT campaign_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM vk_ads GROUP BY campaign_date, utm_source, utm_medium, utm_campaign
UNION ALL
SELECT campaign_date, utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT)
FROM ya_ads GROUP BY campaign_date, utm_source, utm_medium, utm_campaign
