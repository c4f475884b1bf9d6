SELECT CASE grouping(country_code, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country_code, month, count(*) AS events, avg(tone) AS avg_tone
FROM (SELECT country_code, CAST(date_trunc('month', added_at) AS DATE) AS month, tone FROM event_log)
GROUP BY ROLLUP (country_code, month)
