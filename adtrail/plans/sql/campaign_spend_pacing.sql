-- Per UTM triple and day: spend, spend to date and its exact share of the triple's total.
WITH daily AS (
    SELECT utm_source, utm_medium, utm_campaign, campaign_date, sum(daily_spent) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY utm_source, utm_medium, utm_campaign, campaign_date
), paced AS (
    SELECT d.*, (SELECT sum(e.spent) FROM daily e
                 WHERE e.utm_source IS NOT DISTINCT FROM d.utm_source
                   AND e.utm_medium IS NOT DISTINCT FROM d.utm_medium
                   AND e.utm_campaign IS NOT DISTINCT FROM d.utm_campaign
                   AND e.campaign_date <= d.campaign_date) AS to_date,
                (SELECT sum(e.spent) FROM daily e
                 WHERE e.utm_source IS NOT DISTINCT FROM d.utm_source
                   AND e.utm_medium IS NOT DISTINCT FROM d.utm_medium
                   AND e.utm_campaign IS NOT DISTINCT FROM d.utm_campaign) AS total
    FROM daily d
)
SELECT utm_source, utm_medium, utm_campaign, campaign_date, CAST(spent AS BIGINT) AS spent,
       CAST(to_date AS BIGINT) AS spent_to_date,
       CASE WHEN total <> 0 THEN CAST(sign(to_date) * sign(total)
            * ((2 * abs(to_date * 10000) + abs(total)) // (2 * abs(total))) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(38,2)) END AS share_to_date
FROM paced
