SELECT country_code, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(tone) > 0 AND stddev_pop(goldstein) > 0 THEN corr(tone, goldstein) END AS correlation
FROM event_log WHERE tone IS NOT NULL AND goldstein IS NOT NULL
GROUP BY country_code
