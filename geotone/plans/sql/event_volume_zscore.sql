WITH a AS (SELECT max(added_at) AS anchor FROM event_log),
b AS (SELECT country_code,
             CAST(floor((epoch_us(anchor) - epoch_us(added_at)) / 86400000000.0) AS INTEGER) AS bucket
      FROM event_log, a),
c AS (SELECT DISTINCT country_code FROM event_log),
grid AS (SELECT country_code, k AS bucket FROM c, (SELECT range AS k FROM range(1, 366))),
counts AS (SELECT country_code, bucket, count(*) AS n FROM b GROUP BY ALL),
base AS (SELECT g.country_code, coalesce(n, 0) AS n FROM grid g LEFT JOIN counts USING (country_code, bucket)),
s AS (SELECT country_code, avg(n) AS baseline_mean, stddev_samp(n) AS baseline_sd FROM base GROUP BY country_code),
cur AS (SELECT country_code, coalesce(sum(n) FILTER (WHERE bucket = 0), 0) AS current_count FROM c LEFT JOIN counts USING (country_code) GROUP BY country_code)
SELECT country_code, current_count, baseline_mean, baseline_sd,
       CASE WHEN baseline_sd <> 0 THEN (current_count - baseline_mean) / baseline_sd END AS z
FROM cur JOIN s USING (country_code)
