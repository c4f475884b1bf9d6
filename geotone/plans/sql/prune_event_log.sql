SELECT * FROM event_log WHERE added_at >= (SELECT max(added_at) FROM event_log) - INTERVAL 365 DAY
