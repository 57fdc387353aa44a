-- Per month, week of month and UTM triple: spend, the week's spend over all campaigns and the exact share.
WITH weekly AS (
    SELECT strftime(campaign_date, '%Y-%m') AS month,
           CAST((day(campaign_date) - 1) // 7 + 1 AS VARCHAR) AS number_of_week,
           utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS spent
    FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads)
    GROUP BY 1, 2, 3, 4, 5
), totals AS (
    SELECT month, number_of_week, CAST(sum(spent) AS BIGINT) AS week_spent
    FROM weekly GROUP BY 1, 2
)
SELECT w.month, w.number_of_week, w.utm_source, w.utm_medium, w.utm_campaign, w.spent,
       t.week_spent,
       CASE WHEN t.week_spent <> 0 THEN CAST(sign(w.spent) * sign(t.week_spent)
            * ((2 * abs(CAST(w.spent AS HUGEINT) * 10000) + abs(t.week_spent))
               // (2 * abs(t.week_spent))) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(38,2)) END AS share
FROM weekly w LEFT JOIN totals t ON w.month = t.month AND w.number_of_week = t.number_of_week
ORDER BY w.month, w.number_of_week, share DESC NULLS LAST, w.utm_source, w.utm_medium,
         w.utm_campaign
