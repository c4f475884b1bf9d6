WITH cells AS (SELECT CAST(date_trunc('month', added_at) AS DATE) AS month, CAST(floor(lon) AS INT) AS cell_x,
                      CAST(floor(lat) AS INT) AS cell_y, count(*) AS events
               FROM event_log JOIN event_points USING (event_id)
               WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 GROUP BY ALL),
months AS (SELECT month, count(*) AS n, avg(events) AS m, stddev_pop(events) AS s, min(events) < max(events) AS varied
           FROM cells GROUP BY month),
around AS (SELECT c.month, c.cell_x, c.cell_y, c.events, count(*) AS k, sum(o.events) AS t
           FROM cells c JOIN cells o ON c.month = o.month AND abs(c.cell_x - o.cell_x) <= 1 AND abs(c.cell_y - o.cell_y) <= 1
           GROUP BY ALL),
scored AS (SELECT a.*, CASE WHEN k < n AND varied THEN (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z,
                  coalesce(z >= 1.96, false) AS hot
           FROM around a JOIN months USING (month))
SELECT month, cell_x, cell_y, events, z, hot,
       hot AND NOT EXISTS (FROM scored p WHERE p.hot AND p.cell_x = s.cell_x AND p.cell_y = s.cell_y
                                           AND p.month + INTERVAL 1 MONTH = s.month) AS is_new
FROM scored s
