WITH days AS (SELECT DISTINCT country_code, CAST(added_at AS DATE) AS day FROM event_log)
SELECT d.country_code, d.day, count(*) AS n_7d, avg(e.tone) AS avg_tone_7d
FROM days d JOIN event_log e
  ON e.country_code = d.country_code
 AND CAST(e.added_at AS DATE) BETWEEN d.day - 6 AND d.day
GROUP BY d.country_code, d.day
