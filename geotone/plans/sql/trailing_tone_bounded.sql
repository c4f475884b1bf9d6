WITH a AS (SELECT max(added_at) AS anchor FROM event_log)
SELECT country_code,
  count(*) FILTER (WHERE added_at > anchor - INTERVAL 365 DAY) AS n_365d,
  avg(tone) FILTER (WHERE added_at > anchor - INTERVAL 365 DAY) AS avg_365d
FROM event_log, a GROUP BY country_code
