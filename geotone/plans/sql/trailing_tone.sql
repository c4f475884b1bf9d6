WITH a AS (SELECT max(added_at) AS anchor FROM event_log)
SELECT country_code,
  count(*) FILTER (WHERE added_at > anchor - INTERVAL 1 DAY) AS n_1d,
  avg(tone) FILTER (WHERE added_at > anchor - INTERVAL 1 DAY) AS avg_1d,
  count(*) FILTER (WHERE added_at > anchor - INTERVAL 7 DAY) AS n_7d,
  avg(tone) FILTER (WHERE added_at > anchor - INTERVAL 7 DAY) AS avg_7d,
  count(*) FILTER (WHERE added_at > anchor - INTERVAL 30 DAY) AS n_30d,
  avg(tone) FILTER (WHERE added_at > anchor - INTERVAL 30 DAY) AS avg_30d,
  count(*) AS n_all, avg(tone) AS avg_all
FROM event_log, a GROUP BY country_code
