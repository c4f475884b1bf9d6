WITH a AS (SELECT max(added_at) AS anchor FROM event_log),
b AS (SELECT country_code, tone,
             CAST(floor((epoch_us(anchor) - epoch_us(added_at)) / 86400000000.0) AS INTEGER) AS bucket
      FROM event_log, a),
m AS (SELECT country_code, bucket, avg(tone) AS bt FROM b WHERE bucket BETWEEN 0 AND 365 GROUP BY ALL),
s AS (SELECT country_code,
             max(bt) FILTER (WHERE bucket = 0) AS current_tone,
             count(bt) FILTER (WHERE bucket >= 1) AS nb,
             avg(bt) FILTER (WHERE bucket >= 1) AS baseline_mean,
             stddev_samp(bt) FILTER (WHERE bucket >= 1) AS sd
      FROM m GROUP BY country_code),
z AS (SELECT country_code, current_tone, CAST(nb AS INTEGER) AS baseline_days, baseline_mean,
             CASE WHEN nb >= 2 THEN sd END AS baseline_sd,
             CASE WHEN current_tone IS NOT NULL AND nb >= 2 AND sd <> 0 THEN (current_tone - baseline_mean) / sd END AS z
      FROM s)
SELECT * FROM z WHERE z IS NOT NULL AND z <= -2.0
