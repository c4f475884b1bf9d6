WITH RECURSIVE d AS (
  SELECT country_code, day, day_tone, row_number() OVER (PARTITION BY country_code ORDER BY day) AS rn
  FROM (SELECT country_code, CAST(added_at AS DATE) AS day, avg(tone) AS day_tone FROM event_log GROUP BY ALL)
  WHERE day_tone IS NOT NULL),
r AS (SELECT country_code, day, day_tone, rn, day_tone AS ewma FROM d WHERE rn = 1
      UNION ALL
      SELECT d.country_code, d.day, d.day_tone, d.rn, 0.1 * d.day_tone + (1 - 0.1) * r.ewma
      FROM r JOIN d ON d.country_code = r.country_code AND d.rn = r.rn + 1)
SELECT country_code, day, day_tone, ewma FROM r
