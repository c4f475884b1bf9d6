WITH d AS (SELECT country_code, CAST(added_at AS DATE) AS day, avg(tone) AS day_tone FROM event_log GROUP BY ALL),
w AS (SELECT country_code, day, day_tone,
        count(day_tone) OVER win AS nb, avg(day_tone) OVER win AS baseline_mean, stddev_samp(day_tone) OVER win AS sd
      FROM d WINDOW win AS (PARTITION BY country_code ORDER BY day
                            RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT country_code, day, day_tone, CAST(nb AS INTEGER) AS baseline_days, baseline_mean,
       CASE WHEN nb >= 2 THEN sd END AS baseline_sd,
       CASE WHEN day_tone IS NOT NULL AND nb >= 2 AND sd <> 0 THEN (day_tone - baseline_mean) / sd END AS z
FROM w
