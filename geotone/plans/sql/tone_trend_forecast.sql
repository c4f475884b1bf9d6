WITH a AS (SELECT CAST(max(added_at) AS DATE) AS ad FROM event_log),
d AS (SELECT country_code, CAST(added_at AS DATE) AS day, avg(tone) AS day_tone FROM event_log GROUP BY ALL),
x AS (SELECT country_code, day_tone AS y, CAST(day - ad AS DOUBLE) AS x FROM d, a
      WHERE day_tone IS NOT NULL AND day BETWEEN ad - 29 AND ad),
f AS (SELECT country_code, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt FROM x GROUP BY ALL),
c AS (SELECT DISTINCT country_code FROM event_log)
SELECT c.country_code, CAST(coalesce(n, 0) AS INTEGER) AS days_used,
       CASE WHEN n >= 2 THEN slope END AS slope, CASE WHEN n >= 2 THEN icpt END AS intercept,
       CASE WHEN n >= 2 THEN icpt + slope END AS forecast
FROM c LEFT JOIN f USING (country_code)
