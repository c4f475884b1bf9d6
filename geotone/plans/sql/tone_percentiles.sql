WITH t AS (SELECT country_code, tone,
                  row_number() OVER (PARTITION BY country_code ORDER BY tone) AS rn,
                  count(*) OVER (PARTITION BY country_code) AS n
           FROM event_log WHERE tone IS NOT NULL),
p AS (SELECT country_code, any_value(n) AS n, min(tone) AS tone_min, max(tone) AS tone_max,
             max(tone) FILTER (WHERE rn = CAST(ceil(10 * n / 100.0) AS BIGINT)) AS p10,
             max(tone) FILTER (WHERE rn = CAST(ceil(50 * n / 100.0) AS BIGINT)) AS p50,
             max(tone) FILTER (WHERE rn = CAST(ceil(90 * n / 100.0) AS BIGINT)) AS p90
      FROM t GROUP BY country_code),
c AS (SELECT DISTINCT country_code FROM event_log)
SELECT c.country_code, coalesce(n, 0) AS n, tone_min, p10, p50, p90, tone_max FROM c LEFT JOIN p USING (country_code)
