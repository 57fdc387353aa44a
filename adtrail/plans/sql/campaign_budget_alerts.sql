-- Campaign-days spending more than twice the campaign's median daily spend, with the exact ratio.
WITH daily AS (
    SELECT utm_source, utm_medium, utm_campaign, campaign_date,
           CAST(sum(daily_spent) AS BIGINT) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY utm_source, utm_medium, utm_campaign, campaign_date
), with_median AS (
    SELECT d.*, (SELECT CAST(median(e.spent) AS DOUBLE) FROM daily e
                 WHERE e.utm_source = d.utm_source AND e.utm_medium = d.utm_medium
                   AND e.utm_campaign = d.utm_campaign) AS median_spent
    FROM daily d
), alerts AS (
    SELECT *, CAST(2 * spent AS HUGEINT) AS n, CAST(2 * median_spent AS HUGEINT) AS m
    FROM with_median WHERE spent > 2 * median_spent
)
SELECT utm_source, utm_medium, utm_campaign, campaign_date, spent, median_spent,
       CASE WHEN m <> 0 THEN CAST(sign(n) * sign(m)
            * ((2 * abs(n * 100) + abs(m)) // (2 * abs(m))) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(38,2)) END AS spend_to_median
FROM alerts
ORDER BY campaign_date, spend_to_median DESC NULLS LAST, utm_source, utm_medium, utm_campaign
