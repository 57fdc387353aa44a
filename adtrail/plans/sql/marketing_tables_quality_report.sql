-- Raw-row defect counts per table and check, with each table's row count.
WITH s AS (SELECT count(*) AS n, count(*) - count(DISTINCT (visitor_id, visit_date, source, medium, campaign)) AS rep,
                  count(*) FILTER (WHERE visitor_id IS NULL) AS nv,
                  count(*) FILTER (WHERE visit_date IS NULL) AS nd
           FROM sessions),
l AS (SELECT count(*) AS n,
             count(*) - count(DISTINCT (visitor_id, lead_id, created_at, amount, closing_reason, status_id)) AS rep,
             count(*) FILTER (WHERE visitor_id IS NULL) AS nv,
             count(*) FILTER (WHERE created_at IS NULL) AS nc,
             count(*) FILTER (WHERE visitor_id IS NOT NULL AND created_at IS NOT NULL
                              AND NOT EXISTS (SELECT 1 FROM sessions x
                                              WHERE x.visitor_id = leads.visitor_id
                                                AND x.visit_date <= leads.created_at)) AS lb
      FROM leads),
v AS (SELECT count(*) AS n,
             count(*) - count(DISTINCT (campaign_date, utm_source, utm_medium, utm_campaign, daily_spent)) AS rep,
             count(*) FILTER (WHERE daily_spent IS NULL) AS nn,
             count(*) FILTER (WHERE daily_spent < 0) AS neg
      FROM vk_ads),
y AS (SELECT count(*) AS n,
             count(*) - count(DISTINCT (campaign_date, utm_source, utm_medium, utm_campaign, daily_spent)) AS rep,
             count(*) FILTER (WHERE daily_spent IS NULL) AS nn,
             count(*) FILTER (WHERE daily_spent < 0) AS neg
      FROM ya_ads)
SELECT 'sessions' AS table_name, 'null_visitor_id' AS "check", nv AS failing, n AS total FROM s
UNION ALL SELECT 'sessions', 'null_visit_date', nd, n FROM s
UNION ALL SELECT 'sessions', 'repeated_row', rep, n FROM s
UNION ALL SELECT 'leads', 'null_visitor_id', nv, n FROM l
UNION ALL SELECT 'leads', 'null_created_at', nc, n FROM l
UNION ALL SELECT 'leads', 'repeated_row', rep, n FROM l
UNION ALL SELECT 'leads', 'lead_before_any_visit', lb, n FROM l
UNION ALL SELECT 'vk_ads', 'null_daily_spent', nn, n FROM v
UNION ALL SELECT 'vk_ads', 'negative_daily_spent', neg, n FROM v
UNION ALL SELECT 'vk_ads', 'repeated_row', rep, n FROM v
UNION ALL SELECT 'ya_ads', 'null_daily_spent', nn, n FROM y
UNION ALL SELECT 'ya_ads', 'negative_daily_spent', neg, n FROM y
UNION ALL SELECT 'ya_ads', 'repeated_row', rep, n FROM y
