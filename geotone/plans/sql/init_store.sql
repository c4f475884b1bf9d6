WITH seed(code, description) AS (VALUES
  (1, 'MAKE PUBLIC STATEMENT'), (2, 'APPEAL'), (3, 'EXPRESS INTENT TO COOPERATE'), (4, 'CONSULT'),
  (5, 'ENGAGE IN DIPLOMATIC COOPERATION'), (6, 'ENGAGE IN MATERIAL COOPERATION'), (7, 'PROVIDE AID'),
  (8, 'YIELD'), (9, 'INVESTIGATE'), (10, 'DEMAND'), (11, 'DISAPPROVE'), (12, 'REJECT'),
  (13, 'THREATEN'), (14, 'PROTEST'), (15, 'EXHIBIT FORCE POSTURE'), (16, 'REDUCE RELATIONS'),
  (17, 'COERCE'), (18, 'ASSAULT'), (19, 'FIGHT'), (20, 'MASS VIOLENCE'))
SELECT code, description FROM event_codes
UNION ALL
SELECT CAST(code AS INTEGER), description FROM seed WHERE code NOT IN (SELECT code FROM event_codes)
