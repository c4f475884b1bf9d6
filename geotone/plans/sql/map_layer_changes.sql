WITH a AS (SELECT max(added_at) AS anchor FROM event_log),
t AS (SELECT country_code,
  count(*) FILTER (WHERE added_at > anchor - INTERVAL 1 DAY) AS n1,
  avg(tone) FILTER (WHERE added_at > anchor - INTERVAL 1 DAY) AS a1,
  count(*) FILTER (WHERE added_at > anchor - INTERVAL 7 DAY) AS n7,
  avg(tone) FILTER (WHERE added_at > anchor - INTERVAL 7 DAY) AS a7,
  count(*) FILTER (WHERE added_at > anchor - INTERVAL 30 DAY) AS n30,
  avg(tone) FILTER (WHERE added_at > anchor - INTERVAL 30 DAY) AS a30,
  avg(tone) AS aall
  FROM event_log, a GROUP BY country_code),
n AS (SELECT m.objectid, m.iso,
  CASE WHEN t.country_code IS NULL THEN m.avg_tone_yesterday WHEN n1 = 0 THEN 0.0 ELSE a1 END AS avg_tone_yesterday,
  CASE WHEN t.country_code IS NULL THEN m.avg_tone_7d WHEN n7 = 0 THEN 0.0 ELSE a7 END AS avg_tone_7d,
  CASE WHEN t.country_code IS NULL THEN m.avg_tone_30d WHEN n30 = 0 THEN 0.0 ELSE a30 END AS avg_tone_30d,
  CASE WHEN t.country_code IS NULL THEN m.avg_tone_365d ELSE aall END AS avg_tone_365d
  FROM map_layer m LEFT JOIN t ON m.iso = t.country_code),
o AS (SELECT objectid, iso, 'avg_tone_yesterday' AS field, avg_tone_yesterday AS old_value FROM map_layer
      UNION ALL SELECT objectid, iso, 'avg_tone_7d', avg_tone_7d FROM map_layer
      UNION ALL SELECT objectid, iso, 'avg_tone_30d', avg_tone_30d FROM map_layer
      UNION ALL SELECT objectid, iso, 'avg_tone_365d', avg_tone_365d FROM map_layer),
v AS (SELECT objectid, 'avg_tone_yesterday' AS field, avg_tone_yesterday AS new_value FROM n
      UNION ALL SELECT objectid, 'avg_tone_7d', avg_tone_7d FROM n
      UNION ALL SELECT objectid, 'avg_tone_30d', avg_tone_30d FROM n
      UNION ALL SELECT objectid, 'avg_tone_365d', avg_tone_365d FROM n)
SELECT o.objectid, o.iso, o.field, o.old_value, v.new_value
FROM o JOIN v ON o.objectid = v.objectid AND o.field = v.field
WHERE o.old_value IS DISTINCT FROM v.new_value
