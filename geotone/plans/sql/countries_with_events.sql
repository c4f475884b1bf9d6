SELECT objectid, iso FROM map_layer WHERE iso IN (SELECT country_code FROM event_log)
