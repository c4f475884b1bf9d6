SELECT l.country_code, l.root_code, c.description, count(*) AS events
FROM event_log l LEFT JOIN event_codes c ON c.code = l.root_code
GROUP BY l.country_code, l.root_code, c.description
