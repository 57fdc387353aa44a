-- Row count of each raw table, repeats included.
SELECT 'sessions' AS table_name, count(*) AS row_count FROM sessions
UNION ALL SELECT 'leads', count(*) FROM leads
UNION ALL SELECT 'vk_ads', count(*) FROM vk_ads
UNION ALL SELECT 'ya_ads', count(*) FROM ya_ads
