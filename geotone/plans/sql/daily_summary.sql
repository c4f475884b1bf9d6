SELECT country_code, 'daily' AS summary_type, CAST(added_at AS DATE) AS summary_date,
       avg(tone) AS avg_tone, count(*) AS event_count, avg(goldstein) AS avg_goldstein
FROM event_log GROUP BY country_code, CAST(added_at AS DATE)
