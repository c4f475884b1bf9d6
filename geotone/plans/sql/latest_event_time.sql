SELECT max(added_at) AS anchor, count(*) AS events FROM event_log
